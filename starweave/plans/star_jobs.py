"""Jobs that build, load, reload and check the claims star schema."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import parse_date, utc_instant
from starweave.functions.text import normalize_header
from starweave.operators.dimensions import build_dimensions, to_long
from starweave.operators.facts import DEFAULT_BROADCAST_ROWS, fits_broadcast, should_broadcast
from starweave.plans import claims
from starweave.plans.common import SUM_TYPE
from starweave.plans.files import delivered_csv_files
from starweave.plans.load import (CLAIMS_STAR, LoadResult, claims_staged, load_star,
                                  read_dimensions, resolved_load, stage_claims, stage_records)
from starweave.session import new_work_dir
from starweave.sources.delimited import parse_csv_text
from starweave.sources.tables import EXTRACT_TABLES, read_extracts
from starweave.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)

# Deliveries that arrived before this instant (UTC) form the first batch of an
# incremental load.
BATCH_CUTOFF = "2023-01-01 00:00:00"

STAR_TABLES = tuple(s.table for s in CLAIMS_STAR.all_dimensions) + (CLAIMS_STAR.fact.table,)


def _fresh_warehouse(spark: SparkSession, purpose: str = "warehouse") -> ParquetWarehouse:
    return ParquetWarehouse(spark, new_work_dir(spark, purpose))


def full_load(spark: SparkSession, tables_dir: str, load_id: str = "full-1",
              warehouse: ParquetWarehouse | None = None, **kwargs) -> LoadResult:
    """Load the four extracts into ``warehouse`` (a new one by default)."""
    warehouse = warehouse or _fresh_warehouse(spark)
    return load_star(claims_staged(spark, tables_dir), warehouse, load_id, **kwargs)


# ---------------------------------------------------------------- dimensions and facts

def build_dimension_table(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    """Members of one dimension for a new warehouse (unknown member 1, then ids in
    ascending key order), built from all four extracts."""
    staged = claims_staged(spark, tables_dir)
    if spec is claims.DIM_DATE:
        dates = list(claims.FAIT_SINISTRE.date_roles.values())
        staged = staged.select("src_file", "src_line", *[parse_date(c).alias(c) for c in dates])
        return build_dimensions(staged, [spec], dates)[spec.table]
    return build_dimensions(staged, [spec])[spec.table]


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct occurrence, opening or closing date, with calendar attributes."""
    return build_dimension_table(spark, tables_dir, claims.DIM_DATE)


def build_dim_assure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insured parties keyed by (name, plate)."""
    return build_dimension_table(spark, tables_dir, claims.DIM_ASSURE)


def build_dim_intermediaire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brokers keyed by code; the name comes from the code's first staged row."""
    return build_dimension_table(spark, tables_dir, claims.DIM_INTERMEDIAIRE)


def build_dim_lieu_surv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of loss keyed by their text."""
    return build_dimension_table(spark, tables_dir, claims.DIM_LIEU_SURV)


def build_dim_police(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies keyed by policy number."""
    return build_dimension_table(spark, tables_dir, claims.DIM_POLICE)


def build_dim_canal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels keyed by the claim-nature code."""
    return build_dimension_table(spark, tables_dir, claims.DIM_CANAL)


def build_dim_garantie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverages keyed by coverage code."""
    return build_dimension_table(spark, tables_dir, claims.DIM_GARANTIE)


def build_fact_sinistre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row resolved to the nine member ids, amounts and texts, in a
    fresh warehouse, with its lineage."""
    result = full_load(spark, tables_dir)
    return result.staged_facts().select(*result.lineage, *CLAIMS_STAR.fact.columns)


def load_claims_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full folder load into a new warehouse; each fact with its members' keys."""
    return resolved_load(full_load(spark, tables_dir))


def paid_by_year_and_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines and amount paid by occurrence year and coverage, read through
    the loaded star (facts joined to the date and coverage members)."""
    result = full_load(spark, tables_dir)
    return star_paid_by_year_and_coverage(result.warehouse, result.stats)


def broker_loss_ratio_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid against reserve per broker and occurrence year, from the loaded facts
    and the business keys of their members."""
    facts = resolved_load(full_load(spark, tables_dir))
    reserve, paid = (F.sum(c).cast(SUM_TYPE) for c in ("montant_reserve", "montant_reglement"))
    return (facts.groupBy("code_intermediaire", F.year("date_survenance").alias("annee"))
                 .agg(F.count(F.lit(1)).alias("lines"), reserve.alias("reserve"), paid.alias("paid"))
                 .withColumn("paid_ratio", F.when(F.col("reserve") != 0, F.col("paid").cast("double")
                                                  / F.col("reserve").cast("double"))))


def _small(dims, table: str, stats=None) -> bool:
    """Whether a dimension's counted size allows broadcasting it."""
    if stats is not None:
        return fits_broadcast(stats[table], DEFAULT_BROADCAST_ROWS)
    return should_broadcast(dims[table], DEFAULT_BROADCAST_ROWS)


def star_paid_by_year_and_coverage(warehouse: ParquetWarehouse, stats=None) -> DataFrame:
    facts = warehouse.read(CLAIMS_STAR.fact.table)
    dims = read_dimensions(warehouse)
    dates = dims["dim_date"].select(F.col("date_id").alias("fk_date_survenance"), "annee")
    cover = dims["dim_garantie"].select(F.col("id").alias("fk_garantie"), "code_garantie")
    if _small(dims, "dim_date", stats):
        dates = F.broadcast(dates)
    if _small(dims, "dim_garantie", stats):
        cover = F.broadcast(cover)
    return (facts.join(dates, "fk_date_survenance").join(cover, "fk_garantie")
                 .groupBy("annee", "code_garantie")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("montant_reglement").cast(SUM_TYPE).alias("paid")))


# ---------------------------------------------------------------- reports on a load

def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a full folder load, gathered while the load writes."""
    report = full_load(spark, tables_dir).report
    names = [f"rows_read_{t}" for t in EXTRACT_TABLES] + ["rows_read", "facts_attempted", "facts_written"]
    names += [f"members_{s.table}" for s in CLAIMS_STAR.all_dimensions] + ["malformed_amounts"]
    return spark.createDataFrame([(n, int(report[n])) for n in names], "metric string, value long")


UNKNOWN_ROLES = (
    ("date_survenance", ["DATESURV"]), ("date_ouverture", ["DATE_OUVERTURE"]),
    ("date_cloture", ["DATE_CLOTURE"]), ("assure", ["ASSURE", "IMMATRICULATION_ASSURE"]),
    ("intermediaire", ["CODEINTE"]), ("lieu_survenance", ["LIEUSINI"]), ("police", ["NUMPOLICE"]),
    ("canal", ["CODNATSI"]), ("garantie", ["CODEGARA"]),
)


def unknown_member_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact role, the facts that resolve to the unknown member."""
    staged = claims_staged(spark, tables_dir)
    sentinel_date = F.lit(claims.DIM_DATE.unknown).cast("date")
    flags = {}
    for role, cols in UNKNOWN_ROLES:
        if role.startswith("date_"):
            d = parse_date(F.col(cols[0]))
            flags[role] = d.isNull() | (d == sentinel_date)
        elif role == "assure":
            flags[role] = (F.col(cols[0]).isNull() | F.col(cols[1]).isNull()
                           | ((F.col(cols[0]) == "UNKNOWN") & (F.col(cols[1]) == "UNK")))
        else:
            flags[role] = F.col(cols[0]).isNull() | (F.col(cols[0]) == "UNKNOWN")
    counts = staged.agg(F.count(F.lit(1)).alias("facts"),
                        *[F.count_if(f).alias(r) for r, f in flags.items()])
    stacked = F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("unknown_facts"))
                                 for r in flags]))
    return counts.select("facts", stacked).select(
        "role", "facts", "unknown_facts",
        (F.col("unknown_facts") / F.col("facts")).alias("unknown_share"))


def unresolved_keys(facts: DataFrame, dims, roles) -> DataFrame:
    """Per foreign key, the facts whose id is null or not held by exactly one member.

    Facts are counted per id before they meet the members, so the many facts of one
    member, such as the unknown one, never gather in one task.
    """
    used = facts.select(F.inline(F.array(*[
        F.struct(F.lit(spec.table).alias("dimension"), F.col(fk).cast("long").alias("id"), F.lit(fk).alias("role"))
        for fk, spec in roles.items()])))
    used = used.groupBy("dimension", "id", "role").agg(F.count(F.lit(1)).alias("facts"))
    members = reduce(DataFrame.unionByName, [
        dims[spec.table].select(F.lit(spec.table).alias("dimension"), F.col(spec.id_col).cast("long").alias("id"))
        for spec in {spec.table: spec for spec in roles.values()}.values()])
    members = members.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("members"))
    unresolved = F.when(F.coalesce(F.col("members") != 1, F.lit(True)), F.col("facts")).otherwise(0)
    per_role = used.join(members, ["dimension", "id"], "left").groupBy("role").agg(F.sum(unresolved).alias("violations"))
    # A role without any fact has no violation either.
    names = facts.sparkSession.createDataFrame([(fk,) for fk in roles], "role string")
    return names.join(per_role, "role", "left").select(
        F.concat("role", F.lit("_unresolved")).alias("check_name"),
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def integrity_checks(warehouse: ParquetWarehouse) -> DataFrame:
    """Violations of the star's invariants: fact keys without exactly one member,
    business keys held by several members, missing unknown members."""
    dims = read_dimensions(warehouse)
    facts = warehouse.read(CLAIMS_STAR.fact.table)
    roles = {fk: CLAIMS_STAR.dates for fk in CLAIMS_STAR.fact.date_roles}
    roles.update(CLAIMS_STAR.fact.dimension_roles)
    rows = [unresolved_keys(facts, dims, roles)]
    for spec in CLAIMS_STAR.all_dimensions:
        long = to_long(dims[spec.table], spec)
        dup = (long.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                   .agg(F.count(F.lit(1)).alias("violations"))
                   .select(F.lit(f"{spec.table}_duplicate_keys").alias("check_name"), "violations"))
        sentinel = F.array(*[F.lit(v) for v in (
            [spec.unknown] if spec is CLAIMS_STAR.dates else [spec.unknown[k] for k in spec.keys])])
        unk = (long.agg(F.count_if(F.col("key") == sentinel).alias("n"))
                   .select(F.lit(f"{spec.table}_missing_unknown").alias("check_name"),
                           F.when(F.col("n") == 0, 1).otherwise(0).cast("long").alias("violations")))
        rows += [dup, unk]
    return reduce(DataFrame.unionByName, rows)


def fact_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the star of a full load into an empty warehouse."""
    result = full_load(spark, tables_dir)
    return integrity_checks(result.warehouse)


def table_sizes(warehouse: ParquetWarehouse) -> dict[str, int]:
    return {t: warehouse.read(t).count() for t in STAR_TABLES}


def reload_claims_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full load twice on the same input under two load ids; table sizes
    after each run.  Members are insert-only, so the second run adds none; facts
    have no conflict key, so it appends a second copy."""
    warehouse = _fresh_warehouse(spark)
    full_load(spark, tables_dir, "run-1", warehouse)
    first = table_sizes(warehouse)
    full_load(spark, tables_dir, "run-2", warehouse)
    second = table_sizes(warehouse)
    return spark.createDataFrame([(t, first[t], second[t]) for t in STAR_TABLES],
                                 "table_name string, rows_after_first long, rows_after_second long")


# ---------------------------------------------------------------- incremental loads

def split_by_arrival(spark: SparkSession, tables_dir: str, cutoff: str = BATCH_CUTOFF):
    """The extracts split into deliveries that arrived before ``cutoff`` and the rest."""
    extracts = read_extracts(spark, tables_dir)
    before = F.col("src_mtime") < utc_instant(cutoff)
    first = {n: df.where(before) for n, df in extracts.items()}
    second = {n: df.where(~before) for n, df in extracts.items()}
    return first, second


def incremental_load(spark: SparkSession, tables_dir: str, cutoff: str = BATCH_CUTOFF):
    """Load the first deliveries into an empty warehouse, then the rest.

    Returns the warehouse and the largest id of each dimension after batch one.
    """
    first, second = split_by_arrival(spark, tables_dir, cutoff)
    warehouse = _fresh_warehouse(spark)
    r1 = load_star(stage_claims(first), warehouse, "batch-1")
    load_star(stage_claims(second), warehouse, "batch-2")
    return warehouse, {t: st["members"] for t, st in r1.stats.items()}


def _members_long(warehouse: ParquetWarehouse) -> DataFrame:
    dims = read_dimensions(warehouse)
    return reduce(DataFrame.unionByName, [to_long(dims[s.table], s) for s in CLAIMS_STAR.all_dimensions])


def _batch_of(after_first: dict[str, int]):
    cond = None
    for table, last_id in after_first.items():
        c = (F.col("dimension") == F.lit(table)) & (F.col("id") <= F.lit(last_id))
        cond = c if cond is None else cond | c
    return F.when(cond, F.lit(1)).otherwise(F.lit(2))


def load_claims_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member after a two-delivery load, with the delivery that added it."""
    warehouse, after_first = incremental_load(spark, tables_dir)
    long = _members_long(warehouse)
    return long.select(F.col("dimension").alias("dimension_name"), F.col("key")[0].alias("key_1"),
                       F.try_element_at("key", F.lit(2)).alias("key_2"),
                       F.try_element_at("attrs", F.lit(1)).alias("attribute"),
                       _batch_of(after_first).alias("batch"))


def assign_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every member after a two-delivery load: members first seen in the
    second delivery follow the stored maximum; stored ids never change."""
    warehouse, after_first = incremental_load(spark, tables_dir)
    long = _members_long(warehouse)
    return long.select(F.col("dimension").alias("dimension_name"), F.col("key")[0].alias("key_1"),
                       F.try_element_at("key", F.lit(2)).alias("key_2"), "id",
                       _batch_of(after_first).alias("batch"))


# ---------------------------------------------------------------- other load modes

NINE_KEYS = tuple(CLAIMS_STAR.fact.foreign_keys)


def load_claims_skip_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder load with a conflict key on the nine foreign keys: a fact repeating
    an earlier row's keys, or a stored fact's, is skipped."""
    result = full_load(spark, tables_dir, conflict_key=NINE_KEYS)
    return resolved_load(result)


def load_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV files of all delivery folders, whatever their layouts, into one
    star; each fact keeps its file's path and its record number there."""
    files = delivered_csv_files(spark, tables_dir).where(F.size(F.split("path", "/", -1)) == 3)
    lineage = ("path", "record_no")
    records = parse_csv_text(files, header_name=normalize_header)
    staged = stage_records(records, normalize=False, whole_path=True).withColumnsRenamed(
        {"src_file": "path", "src_line": "record_no"})
    result = load_star(staged, _fresh_warehouse(spark), "delivered-1", tables=[], lineage=lineage)
    log.info("delivered files: %s", result.report)
    return resolved_load(result)


def load_claims_flat_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of one flat file of closed claims: missing-value markers are real keys,
    and a malformed date or amount fails the job before any fact is written."""
    tables = ["claims_flat_file"]
    staged = stage_claims(read_extracts(spark, tables_dir, tables), markers=())
    result = load_star(staged, _fresh_warehouse(spark), "flat-1", strict=True, tables=tables)
    return resolved_load(result)

