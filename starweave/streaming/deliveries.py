"""Continuous jobs over extract deliveries.

Each job reads extract files as they land in a folder (a Parquet file stream),
processes every micro-batch with ``foreachBatch`` and keeps its progress in a
checkpoint, so a stopped job resumes where it left off.  Every batch's output is
written under its batch id and replaced if the batch is replayed, so a batch
takes effect at most once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.amounts import amount_malformed
from starweave.functions.markers import present
from starweave.plans.common import SUM_TYPE, amount, day, text
from starweave.plans.load import CLAIMS_STAR, STAGED_FACTS, load_star, resolved_columns, stage_claims
from starweave.session import materialize, new_work_dir
from starweave.sources.tables import EXTRACT_TABLES, layout_columns, table_path
from starweave.sources.warehouse import ParquetWarehouse, is_folder

BATCH_ID = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Row lineage kept by the streaming load, and the arrival order that decides a
# new member's first row.
ARRIVAL_LINEAGE = ("src_file", "src_line", "src_mtime")
ARRIVAL_ORDER = ("src_mtime", "src_file", "src_line")


def extract_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one extract's rows from the Parquet files landing in ``folder``
    whose names match ``glob`` (default: the table ``<table>.parquet``, which is one
    file or a folder of files)."""
    if glob is None and is_folder(spark, table_path(folder, table)):
        folder, glob = table_path(folder, table), "*"
    glob = glob or f"{table}.parquet"
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint: str, output_mode: str = "append"):
    """Process everything available now in micro-batches, then stop; a later run
    with the same checkpoint continues from there.

    State is kept on disk, so it can outgrow the executors' memory.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        # A query keeps the settings it started with.
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
                       .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing a replay's."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")


def _deliveries(spark, folder, tables, globs=None, max_files=None) -> DataFrame:
    streams = []
    for t in tables:
        s = extract_stream(spark, folder, t, (globs or {}).get(t), max_files)
        streams.append(s.withColumn("table_name", F.lit(t)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


# ---------------------------------------------------------------- weekly paid

def paid_by_week_stream(spark: SparkSession, folder: str, out_dir: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly paid per coverage code, kept current as payments stream in.

    The running aggregation lives in the checkpoint's state store; each batch
    emits the weeks it changed (update mode), and the newest version of a week
    is its current value.  Late payments update their own week.
    """
    payments = extract_stream(spark, folder, "claim_payments", glob, max_files_per_trigger)
    weekly = (payments.select(F.to_date(F.date_trunc("week", day("DATESAIS"))).alias("week_start"),
                              text("CODEGARA").alias("CODEGARA"), amount("MNT_REGLEMENT").alias("amt"))
                      .where(F.col("week_start").isNotNull())
                      .groupBy("week_start", "CODEGARA")
                      .agg(F.count(F.lit(1)).alias("payments"),
                           F.coalesce(F.sum("amt"), F.lit(0)).cast(SUM_TYPE).alias("paid")))
    updates = f"{out_dir}/updates"
    run_until_caught_up(weekly, lambda df, bid: write_batch(df, updates, bid),
                        f"{out_dir}/checkpoint", "update")
    return current_weeks(spark, updates)


def current_weeks(spark: SparkSession, updates: str) -> DataFrame:
    """The latest emitted version of every (week, coverage) row."""
    log = spark.read.parquet(updates)
    latest = F.max_by(F.struct("payments", "paid"), F.col(BATCH_ID))
    return (log.groupBy("week_start", "CODEGARA").agg(latest.alias("v"))
               .select("week_start", "CODEGARA", "v.payments", "v.paid"))


def stream_paid_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly paid per coverage code from the payments stream."""
    return paid_by_week_stream(spark, tables_dir, new_work_dir(spark, "paid-by-week"))


# ---------------------------------------------------------------- validation

def validate_stream(spark: SparkSession, folder: str, out_dir: str, tables: Sequence[str] = EXTRACT_TABLES,
                    globs=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Good rows go to ``staging``, rows with a malformed loaded date or amount
    (with all their columns and the reasons) to ``quarantine``."""
    stream = _deliveries(spark, folder, tables, globs, max_files_per_trigger)
    staging, quarantine = f"{out_dir}/staging", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        reasons = _reasons(batch)
        write_batch(reasons.where(F.size("reasons") > 0), quarantine, batch_id)
        write_batch(reasons.where(F.size("reasons") == 0).drop("reasons"), staging, batch_id)

    run_until_caught_up(stream, handle, f"{out_dir}/checkpoint")
    return spark.read.parquet(quarantine).select("src_file", "src_line", "reasons")


def _reasons(batch: DataFrame) -> DataFrame:
    """The batch with a ``reasons`` array (empty for a good row)."""
    checks = []
    for c in ("DATESURV", "DATE_OUVERTURE", "DATE_CLOTURE"):
        v = present(F.col(c))
        checks.append(F.when(v.isNotNull() & day(c).isNull(), F.lit(c)))
    for c in ("MNT_RESERVE", "MNT_REGLEMENT"):
        v = present(F.col(c))
        checks.append(F.when(amount_malformed(v), F.lit(c)))
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return batch.withColumn("reasons", reasons)


def stream_validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate extract rows as they stream in; the quarantine is the result."""
    return validate_stream(spark, tables_dir, new_work_dir(spark, "validate"))


# ---------------------------------------------------------------- deduplication

def dedupe_stream(spark: SparkSession, folder: str, out_dir: str, tables: Sequence[str] = EXTRACT_TABLES,
                  globs=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each whole-row copy group's first arrival (src_mtime, then src_file,
    then src_line), however late later copies arrive.

    Rows are identified by a SHA-256 of their layout columns' JSON (nulls kept).
    A streaming aggregation keeps the earliest arrival per copy group in the
    checkpoint's state store, so each micro-batch costs time in proportion to
    its own rows, and copies inside a batch combine before the shuffle.  Every
    batch appends the groups it touched to ``arrivals``; a group's earliest
    logged arrival is its kept row.  Once the stream has caught up, the kept rows
    are written whole to ``staging/<table>``.
    """
    landed = {t: spark.read.parquet(table_path(folder, t)) if globs is None
              else spark.read.option("pathGlobFilter", globs[t]).parquet(folder) for t in tables}
    layouts = {t: layout_columns(df) for t, df in landed.items()}
    streams = []
    for t in tables:
        s = extract_stream(spark, folder, t, (globs or {}).get(t), max_files_per_trigger)
        key = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in layouts[t]]),
                               {"ignoreNullFields": "false"}), 256)
        streams.append(s.select(F.lit(t).alias("table_name"), key.alias("row_key"),
                                F.struct("src_mtime", "src_file", "src_line").alias("arrival")))
    firsts = (reduce(DataFrame.unionByName, streams)
              .groupBy("table_name", "row_key").agg(F.min("arrival").alias("arrival")))
    arrivals = f"{out_dir}/arrivals"
    run_until_caught_up(firsts, lambda df, bid: write_batch(df, arrivals, bid), f"{out_dir}/checkpoint",
                        "update")
    kept = materialize(kept_rows(spark, arrivals), "kept-rows")
    for t, rows in landed.items():
        lineage = ["src_file", "src_line"]
        # Rows that share file and line are copies, of which one is enough.
        (rows.join(kept.where(F.col("table_name") == t), lineage, "left_semi").dropDuplicates(lineage)
             .select(*[f"`{c}`" for c in rows.columns]).write.mode("overwrite").parquet(f"{out_dir}/staging/{t}"))
    return kept


def kept_rows(spark: SparkSession, arrivals: str) -> DataFrame:
    """The kept row of every copy group logged in ``arrivals``."""
    log = spark.read.parquet(arrivals)
    return (log.groupBy("table_name", "row_key").agg(F.min("arrival").alias("arrival"))
               .select("table_name", "arrival.src_file", "arrival.src_line"))


def stream_dedupe_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop whole-row copies from the stream of extract deliveries."""
    return dedupe_stream(spark, tables_dir, new_work_dir(spark, "dedupe"))


# ---------------------------------------------------------------- loading

def load_stream(spark: SparkSession, folder: str, out_dir: str, tables: Sequence[str] = EXTRACT_TABLES,
                globs=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the star current as extract files arrive: each micro-batch adds its
    unseen members and appends its facts under its own load id.  Returns every
    loaded fact with its members' business keys."""
    extracts = {t: extract_stream(spark, folder, t, (globs or {}).get(t), max_files_per_trigger)
                for t in tables}
    stream = stage_claims(extracts, lineage=ARRIVAL_LINEAGE)
    warehouse = ParquetWarehouse(spark, f"{out_dir}/warehouse")

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_star(batch, warehouse, f"stream-{batch_id:010d}", lineage=ARRIVAL_LINEAGE,
                  order_by=ARRIVAL_ORDER)

    run_until_caught_up(stream, handle, f"{out_dir}/checkpoint")
    return warehouse.read(STAGED_FACTS).select(*resolved_columns(CLAIMS_STAR))


def stream_load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load extract deliveries continuously into a star."""
    return load_stream(spark, tables_dir, new_work_dir(spark, "stream-load"))
