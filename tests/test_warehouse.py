import pytest
from pyspark.sql import functions as F

from starweave.plans import claims
from starweave.sources import warehouse as targets
from starweave.sources.warehouse import ParquetWarehouse


@pytest.fixture
def facts(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "star"))
    for load_id in ("01", "02"):
        warehouse.publish_partition(spark.range(5).withColumn("load_id", F.lit("dropped")), "facts", "load_id", load_id)
    return warehouse


def rows(warehouse):
    return sorted((r["load_id"], r["id"]) for r in warehouse.read("facts").collect())


BEFORE = [(load_id, i) for load_id in ("01", "02") for i in range(5)]


def test_replaces_one_partition(spark, facts):
    assert rows(facts) == BEFORE
    facts.publish_partition(spark.range(7, 9), "facts", "load_id", "02")
    assert rows(facts) == BEFORE[:5] + [("02", 7), ("02", 8)]


def test_rows_can_be_replaced_by_what_is_read_from_them(facts):
    facts.publish_partition(facts.read_partition("facts", "load_id", "02").where("id > 2"), "facts", "load_id", "02")
    assert rows(facts) == BEFORE[:5] + BEFORE[-2:]


def test_a_rerun_that_fails_while_writing_leaves_the_old_rows(spark, facts):
    breaks = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        facts.publish_partition(breaks, "facts", "load_id", "02")
    assert rows(facts) == BEFORE


def test_a_failed_exchange_puts_the_old_rows_back(spark, facts, monkeypatch):
    move = targets.rename

    def fail_once(spark, source, target):
        if "_incoming" in source:
            raise OSError("no such luck")
        move(spark, source, target)

    monkeypatch.setattr(targets, "rename", fail_once)
    with pytest.raises(OSError):
        facts.publish_partition(spark.range(3), "facts", "load_id", "01")
    assert rows(facts) == BEFORE


def test_integrity_check_counts_facts_before_they_meet_members(spark, tiny):
    from starweave.plans.star_jobs import full_load, integrity_checks, unresolved_keys
    checks = integrity_checks(full_load(spark, tiny).warehouse)
    joins = [line for line in checks._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("fk_" in line for line in joins)
    facts = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "fk_garantie long")
    members = spark.createDataFrame([(1, "A"), (2, "B"), (2, "C")], "id long, code_garantie string")
    found = unresolved_keys(facts, {claims.DIM_GARANTIE.table: members}, {"fk_garantie": claims.DIM_GARANTIE})
    assert [tuple(r) for r in found.collect()] == [("fk_garantie_unresolved", 3)]
