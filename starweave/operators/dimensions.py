"""Insert-only dimensions with stable surrogate ids.

A dimension is computed as a set: candidate members are grouped by business key,
keys already stored are removed with an anti-join, and the remaining members get
ids after the stored maximum in ascending key order.  Stored members are never
updated, so their ids never change.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.dates import with_calendar
from starweave.session import materialize


@dataclass(frozen=True)
class DimensionSpec:
    """A text-keyed dimension.

    ``sources`` maps each key and attribute column to the staged column feeding it;
    ``unknown`` holds the sentinel member's values.
    """

    table: str
    keys: tuple[str, ...]
    sources: Mapping[str, str]
    unknown: Mapping[str, str]
    attributes: tuple[str, ...] = ()
    id_col: str = "id"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.attributes

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(self.id_col, T.LongType(), False)]
                            + [T.StructField(c, T.StringType(), True) for c in self.columns])


@dataclass(frozen=True)
class DateDimensionSpec:
    """The date dimension: one member per observed date with calendar attributes."""

    table: str
    id_col: str
    key: str
    unknown: str
    attributes: tuple[str, ...] = field(
        default=("annee", "trimestre", "mois", "jour", "jour_semaine"))

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(self.id_col, T.LongType(), False),
                             T.StructField(self.key, T.DateType(), True)]
                            + [T.StructField(a, T.IntegerType(), True) for a in self.attributes])


def empty_dimension(spark: SparkSession, spec) -> DataFrame:
    return spark.createDataFrame([], spec.schema())


# ---------------------------------------------------------------- candidates

def first_per_key(df: DataFrame, keys: Iterable[str], attributes: Iterable[str],
                  order_by: Iterable[str]) -> DataFrame:
    """One row per key; the first row in ``order_by`` order supplies every attribute,
    even a null one.  Partial aggregation runs before the shuffle, so a hot key
    costs one partial row per task."""
    keys, attributes, order_by = list(keys), list(attributes), list(order_by)
    if not attributes:
        return df.select(*keys).distinct()
    first = F.min_by(F.struct(*attributes), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{a}").alias(a)
                                                       for a in attributes])


def candidate_members(staged: DataFrame, spec: DimensionSpec,
                      order_by: Iterable[str] = ("src_file", "src_line")) -> DataFrame:
    """Distinct members the staged rows would add; a row with a missing key part
    gives none.  An attribute fed by a key's own source column is that key."""
    key_sources = {spec.sources[k] for k in spec.keys}
    derived = {a: next(k for k in spec.keys if spec.sources[k] == spec.sources[a])
               for a in spec.attributes if spec.sources[a] in key_sources}
    own_attrs = [a for a in spec.attributes if a not in derived]
    rows = staged.select(
        *[F.nullif(F.col(spec.sources[k]), F.lit("")).alias(k) for k in spec.keys],
        *[F.nullif(F.col(spec.sources[a]), F.lit("")).alias(a) for a in own_attrs],
        *[F.col(c) for c in order_by if own_attrs],
    ).na.drop(how="any", subset=list(spec.keys))
    members = first_per_key(rows, spec.keys, own_attrs, order_by)
    for a, k in derived.items():
        members = members.withColumn(a, F.col(k))
    return members.select(*spec.columns)


def distinct_dates(df: DataFrame, columns: Iterable[str], name: str = "date_valeur") -> DataFrame:
    """The distinct non-null dates found in any of ``columns``; no gaps are filled."""
    return (df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
              .where(F.col(name).isNotNull()).distinct())


# ---------------------------------------------------------------- set logic

def new_members(candidates: DataFrame, existing: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Candidates whose key is not stored yet (insert-or-ignore)."""
    return candidates.join(existing.select(*keys), list(keys), "left_anti")


def max_id(existing: DataFrame, id_col: str) -> int:
    """The largest stored id, 0 for an empty dimension (one scalar to the driver)."""
    value = existing.agg(F.max(id_col)).head()[0]
    return int(value or 0)


def assign_ids(new: DataFrame, order_by: Iterable[str], start: int, id_col: str = "id") -> DataFrame:
    """Number rows start+1, start+2, ... in ``order_by`` order without a one-task window.

    Rows are range-partitioned and sorted, then checkpointed so partition contents
    stay fixed (range bounds come from sampling and could change on a rerun).
    Per-partition counts (one row per partition) give each partition's offset.
    """
    order_by = list(order_by)
    tagged = (new.orderBy(*order_by)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = materialize(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(id_col, (F.lit(start) + F.col("_off") + local + 1).cast("long"))
                  .drop("_part", "_pos", "_off"))


def _unknown_row(spark: SparkSession, spec) -> DataFrame:
    if isinstance(spec, DateDimensionSpec):
        row = spark.range(1).select(F.to_date(F.lit(spec.unknown)).alias(spec.key))
        return with_calendar(row, spec.key)
    return spark.range(1).select(*[F.lit(spec.unknown[c]).cast("string").alias(c)
                                   for c in spec.columns])


def seed_unknown(existing: DataFrame, spec) -> DataFrame:
    """The sentinel member if the stored dimension lacks it, with the next id.

    Returns the rows to append (empty when already seeded); safe to repeat.
    """
    spark = existing.sparkSession
    keys = [spec.key] if isinstance(spec, DateDimensionSpec) else list(spec.keys)
    missing = new_members(_unknown_row(spark, spec), existing, keys)
    start = max_id(existing, spec.id_col)
    return missing.withColumn(spec.id_col, F.lit(start + 1).cast("long")).select(
        *spec.schema().fieldNames())


def upsert_dimension(candidates: DataFrame, existing: DataFrame, spec: DimensionSpec) -> DataFrame:
    """New members (with ids after the stored maximum, in key order) of a text
    dimension.  ``existing`` must already hold the sentinel."""
    fresh = new_members(candidates, existing, spec.keys)
    start = max_id(existing, spec.id_col)
    return assign_ids(fresh, spec.keys, start, spec.id_col).select(*spec.schema().fieldNames())


def upsert_date_dimension(dates: DataFrame, existing: DataFrame, spec: DateDimensionSpec) -> DataFrame:
    """New members of the date dimension with calendar attributes."""
    fresh = new_members(dates.select(spec.key), existing, [spec.key])
    start = max_id(existing, spec.id_col)
    numbered = assign_ids(fresh, [spec.key], start, spec.id_col)
    return with_calendar(numbered, spec.key).select(*spec.schema().fieldNames())


def add_members(candidates: DataFrame, spec, existing: DataFrame) -> DataFrame:
    """Rows to append to a stored dimension: its sentinel if absent, then unseen
    members with ids after the stored maximum.  Materialized, so appending them to
    the table they were computed from cannot change them."""
    seed = materialize(seed_unknown(existing, spec))
    seeded = existing.unionByName(seed)
    if isinstance(spec, DateDimensionSpec):
        added = upsert_date_dimension(candidates, seeded, spec)
    else:
        added = upsert_dimension(candidates, seeded, spec)
    return materialize(seed.unionByName(added))


def build_dimension(candidates: DataFrame, spec, existing: DataFrame | None = None) -> DataFrame:
    """All members after adding ``candidates``: stored ones, the sentinel, new ones."""
    if existing is None:
        existing = empty_dimension(candidates.sparkSession, spec)
    return existing.unionByName(add_members(candidates, spec, existing))


# ---------------------------------------------------------------- all dimensions at once
#
# A load adds members to several dimensions.  Rather than one load per dimension,
# members are handled in one long table: (dimension, key array, attribute array,
# id).  Each dimension's candidates are reduced first; then one anti-join removes stored
# keys and one sort numbers the new members of all dimensions.

LONG_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType(), False),
    T.StructField("key", T.ArrayType(T.StringType(), True), False),
    T.StructField("attrs", T.ArrayType(T.StringType(), True), True),
    T.StructField("id", T.LongType(), False),
])


def _spec_key_names(spec) -> list[str]:
    return [spec.key] if isinstance(spec, DateDimensionSpec) else list(spec.keys)


def _spec_attr_names(spec) -> list[str]:
    return [] if isinstance(spec, DateDimensionSpec) else list(spec.attributes)


def _sentinel_key(spec) -> list[str]:
    if isinstance(spec, DateDimensionSpec):
        return [spec.unknown]
    return [spec.unknown[k] for k in spec.keys]


def to_long(dim: DataFrame, spec) -> DataFrame:
    """A stored dimension in the long form."""
    if isinstance(spec, DateDimensionSpec):
        key = F.array(F.date_format(F.col(spec.key), "yyyy-MM-dd"))
        attrs = F.array().cast("array<string>")
    else:
        key = F.array(*[F.col(k) for k in spec.keys])
        attrs = F.array(*[F.col(a) for a in spec.attributes]).cast("array<string>")
    return dim.select(F.lit(spec.table).alias("dimension"), key.alias("key"),
                      attrs.alias("attrs"), F.col(spec.id_col).cast("long").alias("id"))


def from_long(long: DataFrame, spec) -> DataFrame:
    """Rows of one dimension from the long form, in the dimension's own schema."""
    rows = long.where(F.col("dimension") == F.lit(spec.table))
    if isinstance(spec, DateDimensionSpec):
        rows = rows.select(F.col("id").alias(spec.id_col),
                           F.to_date(F.col("key")[0]).alias(spec.key))
        return with_calendar(rows, spec.key).select(*spec.schema().fieldNames())
    return rows.select(F.col("id").alias(spec.id_col),
                       *[F.col("key")[i].alias(k) for i, k in enumerate(spec.keys)],
                       *[F.col("attrs")[i].alias(a) for i, a in enumerate(spec.attributes)])


def member_rows(staged: DataFrame, specs, date_columns: Iterable[str] = (),
                order_by: Iterable[str] = ("src_file", "src_line")) -> DataFrame:
    """Candidate members of every dimension in long form; a staged row with a missing
    key part yields none.

    ``date_columns`` are already parsed date columns feeding the date dimension.
    Each dimension reads its own columns only and is reduced before the dimensions are
    stacked: to its keys where attributes follow from the key, else to the first row of
    each file and wording.  ``_order`` holds that row's place, and nothing for the former.
    """
    order_by = list(order_by)
    place_type = staged.select(F.struct(*order_by).alias("_order")).schema["_order"].dataType
    parts = [_distinct_days(staged, spec, date_columns, place_type) if isinstance(spec, DateDimensionSpec)
             else _distinct_texts(staged, spec, order_by, place_type) for spec in specs]
    return reduce(DataFrame.unionByName, parts)


def _distinct_days(staged: DataFrame, spec: DateDimensionSpec, columns: Iterable[str],
                   place_type: T.StructType) -> DataFrame:
    return distinct_dates(staged, columns, spec.key).select(
        F.lit(spec.table).alias("dimension"), F.array(F.date_format(F.col(spec.key), "yyyy-MM-dd")).alias("key"),
        F.array().cast("array<string>").alias("attrs"), F.lit(None).cast(place_type).alias("_order"))


def _distinct_texts(staged: DataFrame, spec: DimensionSpec, order_by: list[str],
                    place_type: T.StructType) -> DataFrame:
    sources = dict.fromkeys(spec.sources[c] for c in spec.columns)
    texts = {source: f"_text_{i}" for i, source in enumerate(sources)}
    keys = [texts[spec.sources[k]] for k in spec.keys]
    attributes = [texts[spec.sources[a]] for a in spec.attributes]
    places = [f"_place_{i}" for i in range(len(order_by))]
    rows = staged.select(*[F.nullif(F.col(source), F.lit("")).alias(name) for source, name in texts.items()],
                         *[F.col(c).alias(name) for c, name in zip(order_by, places)]).na.drop(subset=keys)
    if set(attributes) <= set(keys):
        found = rows.select(*texts.values()).distinct()
        place = F.lit(None).cast(place_type)
    else:
        *files, line = places
        found = rows.groupBy(*texts.values(), *files).agg(F.min(line).alias(line))
        place = F.struct(*[F.col(name).alias(c) for c, name in zip(order_by, places)])
    return found.select(F.lit(spec.table).alias("dimension"), F.array(*keys).alias("key"),
                        F.array(*attributes).cast("array<string>").alias("attrs"), place.alias("_order"))


def _sentinel_condition(specs) -> Column:
    cond = None
    for s in specs:
        c = (F.col("dimension") == F.lit(s.table)) & (F.col("key") == F.array(
            *[F.lit(v) for v in _sentinel_key(s)]))
        cond = c if cond is None else cond | c
    return cond


def _text_bytes() -> Column:
    texts = F.concat("key", F.coalesce("attrs", F.array().cast("array<string>")))
    return F.sum(F.octet_length(F.array_join(texts, "")).cast("long"))


def first_members(ranked: DataFrame) -> DataFrame:
    """(dimension, key, attrs, _prio) of each member's first row, by ``_prio``, then ``_order``."""
    places = [F.col(f"_order.{name}") for name in ranked.schema["_order"].dataType.names]
    rank = F.row_number().over(Window.partitionBy("dimension", "key").orderBy("_prio", *places, "attrs"))
    return ranked.withColumn("_rank", rank).where("_rank = 1").select("dimension", "key", "attrs", "_prio")


def add_members_long(candidates: DataFrame, existing_long: DataFrame, specs):
    """Members to append, in long form with ids, and per-dimension stats.

    ``candidates`` is the output of :func:`member_rows`.  Each dimension's
    sentinel is added if absent; a candidate equal to a sentinel key merges with
    it.  New members of a dimension get ids after its stored maximum: the
    sentinel first, then ascending key order.

    The new members are sorted by range and written once; per-partition counts
    (one row per partition and dimension) come back to the driver, which turns
    them into id offsets.  The returned members depend only on that written
    table, so appending them to the stored dimensions cannot change them.
    Stats per table: members after the load and the bytes of their texts, members
    added, the unknown id.
    """
    spark = candidates.sparkSession
    stored = {r["dimension"]: r for r in existing_long.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("max_id"), _text_bytes().alias("bytes"),
        F.max(F.when(_sentinel_condition(specs), F.col("id"))).alias("unknown_id")).collect()}
    sentinels = spark.createDataFrame(
        [(s.table, _sentinel_key(s), [s.unknown[a] for a in _spec_attr_names(s)]) for s in specs],
        "dimension string, key array<string>, attrs array<string>")
    ranked = (candidates.select("dimension", "key", "attrs", F.lit(1).alias("_prio"), "_order")
              .unionByName(sentinels.select("dimension", "key", "attrs", F.lit(0).alias("_prio"),
                                            F.lit(None).cast(candidates.schema["_order"].dataType)
                                            .alias("_order"))))
    first = first_members(ranked)
    fresh = first.join(existing_long.select("dimension", "key"), ["dimension", "key"], "left_anti")
    tagged = (fresh.orderBy("dimension", "_prio", "key")
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = materialize(tagged, "members").withColumn(
        "_local", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = (tagged.groupBy("_part", "dimension")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("_local").alias("first"), _text_bytes().alias("bytes"),
                         F.max(F.when(F.col("_prio") == 0, F.col("_local"))).alias("sentinel_at"))
                    .collect())
    next_id = {s.table: int((stored.get(s.table) or {"max_id": 0})["max_id"] or 0) for s in specs}
    stats = {s.table: {"members": int(stored[s.table]["n"]) if s.table in stored else 0,
                       "bytes": int(stored[s.table]["bytes"]) if s.table in stored else 0, "added": 0,
                       "unknown_id": stored[s.table]["unknown_id"] if s.table in stored else None}
             for s in specs}
    offsets = []
    for r in sorted(counts, key=lambda r: (r["dimension"], r["_part"])):
        start = next_id[r["dimension"]]
        offsets.append((r["_part"], r["dimension"], int(r["first"]), start))
        if r["sentinel_at"] is not None:
            stats[r["dimension"]]["unknown_id"] = start + int(r["sentinel_at"]) - int(r["first"]) + 1
        next_id[r["dimension"]] = start + int(r["n"])
        stats[r["dimension"]]["added"] += int(r["n"])
        stats[r["dimension"]]["members"] += int(r["n"])
        stats[r["dimension"]]["bytes"] += int(r["bytes"])
    offsets_df = spark.createDataFrame(
        offsets, "_part int, dimension string, _first long, _start long")
    members = (tagged.join(F.broadcast(offsets_df), ["_part", "dimension"])
                     .select("dimension", "key", "attrs",
                             (F.col("_start") + F.col("_local") - F.col("_first") + 1)
                             .cast("long").alias("id")))
    return members, stats


def new_members_long(candidates: DataFrame, existing_long: DataFrame, specs) -> DataFrame:
    """Members to append, in long form with ids (see :func:`add_members_long`)."""
    return add_members_long(candidates, existing_long, specs)[0]


def build_dimensions(staged: DataFrame, specs, date_columns: Iterable[str] = (),
                     order_by: Iterable[str] = ("src_file", "src_line")) -> dict[str, DataFrame]:
    """Members of every dimension in ``specs`` for a new warehouse: unknown
    member 1, then ids in ascending key order."""
    spark = staged.sparkSession
    existing = spark.createDataFrame([], LONG_SCHEMA)
    long = new_members_long(member_rows(staged, specs, date_columns, order_by), existing, specs)
    return {s.table: from_long(long, s) for s in specs}
