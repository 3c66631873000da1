"""Upkeep of a loaded star: merging spellings of one thing, and retention.

Both tell for some members which other one takes their place.  Facts are pointed to
it first, and only then are the members removed, so a run that stops in between
leaves members without facts but never a fact without its member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.text import fold_accents
from starweave.operators.dimensions import to_long
from starweave.plans import claims
from starweave.plans.load import CLAIMS_STAR, LOAD_ID, StarSpec, read_dimensions
from starweave.plans.star_jobs import full_load
from starweave.session import materialize
from starweave.sources.warehouse import ParquetWarehouse

RETENTION_CUTOFF = "2021-01-01"


def members_with_facts(warehouse: ParquetWarehouse, star: StarSpec = CLAIMS_STAR) -> DataFrame:
    """(dimension, id, key_1, key_2, unknown, facts, last_closed) of all members but dates.

    ``facts`` point to the member.  ``last_closed`` is their latest closing date,
    the end of time if one of them has none.
    """
    dims, facts = read_dimensions(warehouse, star), warehouse.read(star.fact.table)
    roles = star.fact.dimension_roles
    members = reduce(DataFrame.unionByName, [
        to_long(dims[spec.table], spec).withColumn("unknown", F.col("key") == F.array(*[F.lit(spec.unknown[k]) for k in spec.keys]))
        for spec in roles.values()])
    dates = dims[star.dates.table].select(F.col(star.dates.id_col).alias("fk_date_cloture"), F.col(star.dates.key).alias("closed"))
    closed = F.when(F.col("closed") == F.to_date(F.lit(star.dates.unknown)), F.to_date(F.lit("9999-12-31"))).otherwise(F.col("closed"))
    used = (facts.join(dates, "fk_date_cloture")
                 .select(closed.alias("closed"), F.inline(F.array(*[
                     F.struct(F.lit(spec.table).alias("dimension"), F.col(fk).alias("id")) for fk, spec in roles.items()])))
                 .groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("facts"), F.max("closed").alias("last_closed")))
    return members.join(used, ["dimension", "id"], "left").select(
        "dimension", "id", F.col("key")[0].alias("key_1"), F.get("key", F.lit(1)).alias("key_2"), "unknown",
        F.coalesce("facts", F.lit(0)).alias("facts"), "last_closed")


def replace_members(warehouse: ParquetWarehouse, replaced: DataFrame, star: StarSpec = CLAIMS_STAR) -> None:
    """Point all facts of members to others, then remove these members.

    ``replaced`` holds (dimension, id, new_id) and must not depend on the stored star
    any more.  Repeating a run changes nothing.
    """
    tables = [r["dimension"] for r in replaced.select("dimension").distinct().collect()]
    roles = {fk: spec for fk, spec in star.fact.dimension_roles.items() if spec.table in tables}
    if not roles:
        return
    of = lambda spec: replaced.where(F.col("dimension") == spec.table)
    for load in warehouse.read(star.fact.table).select(LOAD_ID).distinct().collect():
        facts = warehouse.read_partition(star.fact.table, LOAD_ID, load[0])
        for fk, spec in roles.items():
            change = of(spec).select(F.col("id").alias(fk), F.col("new_id").alias(f"_{fk}"))
            facts = facts.join(change, fk, "left").withColumn(fk, F.coalesce(f"_{fk}", fk)).drop(f"_{fk}")
        warehouse.publish_partition(facts.select(*star.fact.columns), star.fact.table, LOAD_ID, load[0])
    dims = read_dimensions(warehouse, star)
    for spec in {s.table: s for s in roles.values()}.values():
        left = dims[spec.table].join(of(spec).select(F.col("id").alias(spec.id_col)), spec.id_col, "left_anti")
        warehouse.publish_table(left.select(*spec.schema().fieldNames()), spec.table)


def plain_key(dimension: Column, key: Column, number: int) -> Column:
    """A key part without what tells mere spellings apart."""
    plain = F.trim(F.upper(fold_accents(key)))
    if number == 1:
        broker = dimension == claims.DIM_INTERMEDIAIRE.table
        return F.when(broker, F.regexp_replace(plain, "^0+(?=[0-9])", "")).otherwise(plain)
    return F.translate(plain, " -", "")


def merge_variants(warehouse: ParquetWarehouse) -> DataFrame:
    """Merge members that are spellings of one thing; the one with the most facts stays.

    Returns each member before the merge with the one that stands for it now.
    """
    members = materialize(members_with_facts(warehouse), "members")
    plain = members.withColumns({
        "plain_1": plain_key(F.col("dimension"), F.col("key_1"), 1),
        "plain_2": F.coalesce(plain_key(F.col("dimension"), F.col("key_2"), 2), F.lit(""))})
    best = F.min(F.struct((-F.col("facts")).alias("rank"), F.col("key_1").alias("kept_key_1"),
                          F.col("key_2").alias("kept_key_2"), F.col("id").alias("kept_id")))
    groups = ["dimension", "plain_1", "plain_2", "unknown"]
    merged = materialize(plain.join(plain.groupBy(*groups).agg(best.alias("best")), groups)
                              .select(*members.columns, "best.kept_id", "best.kept_key_1", "best.kept_key_2"), "merged")
    replace_members(warehouse, merged.where("id != kept_id").select("dimension", "id", F.col("kept_id").alias("new_id")))
    return merged.select(F.col("dimension").alias("dimension_name"), "key_1", "key_2", "kept_key_1", "kept_key_2", "facts")


def purge_expired(warehouse: ParquetWarehouse, cutoff: str = RETENTION_CUTOFF) -> DataFrame:
    """Delete insured parties and policies whose claims all closed before ``cutoff``.

    Their facts stay, for the unknown member.  Returns each member before the run with
    its facts before and after it, as they are stored.
    """
    personal = F.col("dimension").isin(claims.DIM_ASSURE.table, claims.DIM_POLICE.table)
    before = materialize(members_with_facts(warehouse).where(personal), "members")
    expired = ~F.col("unknown") & F.coalesce(F.col("last_closed") < F.lit(cutoff).cast("date"), F.lit(True))
    before = before.withColumn("deleted", expired)
    unknown = before.where("unknown").select("dimension", F.col("id").alias("new_id"))
    replace_members(warehouse, before.where("deleted").join(F.broadcast(unknown), "dimension").select("dimension", "id", "new_id"))
    after = members_with_facts(warehouse).select("dimension", "id", F.col("facts").alias("facts_after"))
    return before.join(after, ["dimension", "id"], "left").select(
        F.col("dimension").alias("dimension_name"), "key_1", "key_2", F.col("facts").alias("facts_before"),
        F.coalesce("facts_after", F.lit(0)).alias("facts_after"), "deleted")


def merge_member_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extracts into a new star and merge spellings of one member there."""
    return merge_variants(full_load(spark, tables_dir).warehouse)


def purge_expired_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extracts into a new star and delete parties past their retention there."""
    return purge_expired(full_load(spark, tables_dir).warehouse)
