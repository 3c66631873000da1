"""Streaming jobs resume from their checkpoint and end where a batch job would."""

import os
import tempfile

import pyarrow.parquet as pq

from starweave.plans.load import load_star, resolved_load, stage_claims
from starweave.sources.warehouse import ParquetWarehouse
from starweave.streaming import deliveries
from tests.compare import normalized


def land(src_path, folder, table, parts, first_n):
    """Split one extract into ``parts`` delivery files by file name; write the
    first ``first_n`` of them into the landing folder now, return a callable
    that writes the rest."""
    t = pq.read_table(src_path)
    names = sorted(set(t.column("src_file").to_pylist()))
    groups = [names[i::parts] for i in range(parts)]

    def write(i):
        keep = set(groups[i])
        mask = [n in keep for n in t.column("src_file").to_pylist()]
        pq.write_table(t.filter(mask), os.path.join(folder, f"{table}-{i:03d}.parquet"))

    for i in range(first_n):
        write(i)
    return lambda: [write(i) for i in range(first_n, parts)]


def test_stream_load_resumes_to_the_batch_result(spark, tiny):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    rest = land(f"{tiny}/claim_closures.parquet", landing, "claim_closures", 3, 1)
    globs = {"claim_closures": "claim_closures-*.parquet"}
    kw = dict(tables=["claim_closures"], globs=globs, max_files_per_trigger=1)
    first = deliveries.load_stream(spark, landing, out, **kw).count()
    rest()
    final = deliveries.load_stream(spark, landing, out, **kw)
    batch = resolved_load(load_star(stage_claims({"claim_closures": spark.read.parquet(
        f"{tiny}/claim_closures.parquet")}), ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-")), "b"))
    assert 0 < first < final.count()
    assert normalized(map(tuple, final.collect())) == normalized(map(tuple, batch.collect()))


def test_stream_paid_by_week_updates_late_weeks(spark, tiny):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="weekly-")
    rest = land(f"{tiny}/claim_payments.parquet", landing, "claim_payments", 4, 2)
    glob = "claim_payments-*.parquet"
    deliveries.paid_by_week_stream(spark, landing, out, glob, 1)
    rest()
    final = deliveries.paid_by_week_stream(spark, landing, out, glob, 1)
    batch = deliveries.current_weeks(spark, f"{out}/updates")
    assert normalized(map(tuple, final.collect())) == normalized(map(tuple, batch.collect()))
    one_shot = deliveries.stream_paid_by_week(spark, tiny)
    assert normalized(map(tuple, final.collect())) == normalized(map(tuple, one_shot.collect()))


def test_stream_dedupe_keeps_first_arrivals_across_runs(spark, tiny):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="dedupe-")
    rest = land(f"{tiny}/claim_openings.parquet", landing, "claim_openings", 3, 1)
    globs = {"claim_openings": "claim_openings-*.parquet"}
    deliveries.dedupe_stream(spark, landing, out, ["claim_openings"], globs, 1)
    rest()
    final = deliveries.dedupe_stream(spark, landing, out, ["claim_openings"], globs, 1)
    src = spark.read.parquet(f"{tiny}/claim_openings.parquet")
    cols = [c for c in src.columns if c not in ("src_file", "src_line", "src_mtime")]
    from pyspark.sql import functions as F
    firsts = (src.groupBy(*cols).agg(F.min(F.struct("src_mtime", "src_file", "src_line")).alias("f"))
                 .select(F.lit("claim_openings").alias("table_name"), "f.src_file", "f.src_line"))
    assert normalized(map(tuple, final.collect())) == normalized(map(tuple, firsts.collect()))
    staged = spark.read.parquet(f"{out}/staging/claim_openings")
    assert staged.columns == src.columns
    assert staged.select(*cols).exceptAll(src.select(*cols).distinct()).isEmpty()
    assert staged.count() == firsts.count()


def test_stream_validation_splits_every_row_once(spark, tiny):
    out = tempfile.mkdtemp(prefix="validate-")
    bad = deliveries.validate_stream(spark, tiny, out)
    good = spark.read.parquet(f"{out}/staging")
    total = sum(spark.read.parquet(f"{tiny}/{t}.parquet").count() for t in deliveries.EXTRACT_TABLES)
    assert bad.count() + good.count() == total
    both = good.select("src_file", "src_line").intersect(bad.select("src_file", "src_line"))
    assert both.count() == 0


def same_from_folders(spark, job, tables_dir, tables=deliveries.EXTRACT_TABLES):
    """Whether ``job`` gives the same rows when each table is a folder of files."""
    folders = tempfile.mkdtemp(prefix="tables-")
    for table in tables:
        spark.read.parquet(f"{tables_dir}/{table}.parquet").repartition(3).write.parquet(f"{folders}/{table}.parquet")
    found, expected = job(spark, folders).collect(), job(spark, tables_dir).collect()
    return bool(found) and normalized(map(tuple, found)) == normalized(map(tuple, expected))


def test_stream_dedupe_reads_tables_stored_as_folders(spark, tiny):
    assert same_from_folders(spark, deliveries.stream_dedupe_deliveries, tiny)


def test_stream_load_reads_tables_stored_as_folders(spark, tiny):
    assert same_from_folders(spark, deliveries.stream_load_deliveries, tiny)


def test_stream_paid_by_week_reads_a_table_stored_as_a_folder(spark, tiny):
    assert same_from_folders(spark, deliveries.stream_paid_by_week, tiny, ["claim_payments"])


def test_stream_validation_reads_tables_stored_as_folders(spark, tiny):
    assert same_from_folders(spark, deliveries.stream_validate_deliveries, tiny)
