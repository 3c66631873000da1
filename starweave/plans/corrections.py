"""Corrected versions of files that a star already holds.

The facts of a file lie in the partition of the load that first brought it.  A
correction exchanges that partition for one with the file's new facts and all other
files' old ones, so a file's facts are replaced whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.plans.load import CLAIMS_STAR, LOAD_ID, STAGED_FACTS, StarSpec, load_star, publish_facts
from starweave.session import materialize
from starweave.sources.warehouse import ParquetWarehouse

# The load that a fact was corrected by; null for facts as first loaded.
CORRECTED_BY = "corrected_by"


def stored_facts(warehouse: ParquetWarehouse, load_id: str) -> DataFrame:
    """Facts of a load with their lineage and the run that corrected them."""
    facts = warehouse.read_partition(STAGED_FACTS, LOAD_ID, load_id).drop(LOAD_ID)
    return facts if CORRECTED_BY in facts.columns else facts.withColumn(CORRECTED_BY, F.lit(None).cast("string"))


def load_corrections(staged: DataFrame, warehouse: ParquetWarehouse, run_id: str,
                     star: StarSpec = CLAIMS_STAR) -> DataFrame:
    """Load corrected files in place of their earlier versions.

    ``staged`` holds all rows of each corrected file.  Unseen members are added and
    stored ones stay as they are.  Files that no load has brought yet become facts of
    ``run_id``.  Repeating a run changes nothing.  Returns a row for each file:
    (src_file, load_id, facts_removed, facts_written), where ``load_id`` tells whose
    partition holds the file now.
    """
    load_star(staged, warehouse, run_id, star, publish=False)
    new = stored_facts(warehouse, run_id).withColumn(CORRECTED_BY, F.lit(run_id))
    written = new.groupBy("src_file").agg(F.count(F.lit(1)).alias("facts_written"))
    removed = (warehouse.read(STAGED_FACTS).where(F.col(LOAD_ID) != run_id).groupBy("src_file", LOAD_ID)
                        .agg(F.count(F.lit(1)).alias("facts")))
    # A file that several loads have brought stays in the first one's partition.
    report = materialize(written.join(removed, "src_file", "left").groupBy("src_file").agg(
        F.coalesce(F.min(LOAD_ID), F.lit(run_id)).alias(LOAD_ID), F.coalesce(F.sum("facts"), F.lit(0)).alias("facts_removed"),
        F.first("facts_written").alias("facts_written"), F.collect_list(LOAD_ID).alias("held_by")), "corrected-files")
    loads = [r[0] for r in report.select(F.explode("held_by").alias("load")).distinct().collect()]
    for load_id in [*sorted(loads), run_id]:
        facts = new.join(report.where(F.col(LOAD_ID) == load_id), "src_file", "left_semi")
        if load_id != run_id:
            facts = stored_facts(warehouse, load_id).join(report, "src_file", "left_anti").unionByName(facts)
        warehouse.publish_partition(facts, STAGED_FACTS, LOAD_ID, load_id)
        publish_facts(warehouse, load_id, star)
    return report.drop("held_by")
