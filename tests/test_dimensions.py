from pyspark.sql import functions as F

from starweave.operators.dimensions import (LONG_SCHEMA, assign_ids, first_members, first_per_key, member_rows,
                                            new_members_long, seed_unknown)
from starweave.plans import claims


def test_assign_ids_numbers_in_key_order_across_partitions(spark):
    keys = [f"k{i:05d}" for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "key string").repartition(13)
    rows = assign_ids(df, ["key"], 40, "id").collect()
    got = {r.key: r.id for r in rows}
    assert got == {k: 41 + i for i, k in enumerate(sorted(keys))}


def test_first_per_key_keeps_a_null_first_attribute(spark):
    df = spark.createDataFrame([("c", None, "f1", 1), ("c", "late", "f1", 2), ("d", "x", "f0", 9)],
                               "code string, name string, src_file string, src_line long")
    got = sorted(tuple(r) for r in first_per_key(df, ["code"], ["name"], ["src_file", "src_line"]).collect())
    assert got == [("c", None), ("d", "x")]


def test_seed_unknown_is_safe_to_repeat(spark):
    spec = claims.DIM_GARANTIE
    empty = spark.createDataFrame([], spec.schema())
    seed = seed_unknown(empty, spec)
    assert [tuple(r) for r in seed.collect()] == [(1, "UNKNOWN")]
    assert seed_unknown(seed, spec).count() == 0


def test_new_members_follow_the_stored_maximum(spark):
    spec = claims.DIM_POLICE
    staged = spark.createDataFrame([("f", 1, "P5"), ("f", 2, "P1"), ("f", 3, "P0"), ("f", 4, "UNKNOWN")],
                                   "src_file string, src_line long, NUMPOLICE string")
    stored = spark.createDataFrame([("dim_police", ["UNKNOWN"], [], 1), ("dim_police", ["P1"], [], 7)],
                                   LONG_SCHEMA)
    fresh = new_members_long(member_rows(staged, [spec]), stored, [spec])
    assert sorted((r.key[0], r.id) for r in fresh.collect()) == [("P0", 8), ("P5", 9)]


def test_first_row_of_a_member_is_found_without_sorting_all_rows(spark, capsys):
    # Made-up brokers: the name in the earliest file and line counts, even if it is missing there.
    rows = [("f2", 1, "B1", "late"), ("f1", 9, "B1", "second"), ("f1", 2, "B1", "first"), ("f1", 10, "B2", "x"),
            ("f1", 3, "B2", None), ("f3", 1, "B3", "only"), ("f3", 1, "B3", "only")]
    staged = spark.createDataFrame(rows, "src_file string, src_line long, CODEINTE string, INTERMEDIAIRE string")
    first = first_members(member_rows(staged, [claims.DIM_INTERMEDIAIRE]).withColumn("_prio", F.lit(1)))
    assert {r["key"][0]: r["attrs"][0] for r in first.collect()} == {"B1": "first", "B2": None, "B3": "only"}
    first.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_candidates_are_reduced_before_dimensions_are_stacked(spark):
    # Made-up rows: two policies and two names of one broker, repeated many times in two files.
    staged = spark.range(4000).select(
        F.concat(F.lit("f"), F.col("id") % 2).alias("src_file"), F.col("id").alias("src_line"),
        F.concat(F.lit("P"), F.col("id") % 2).alias("NUMPOLICE"), F.lit("B1").alias("CODEINTE"),
        F.when(F.col("id") % 4 < 2, "a").otherwise("b").alias("INTERMEDIAIRE"),
        F.lit("2020-01-02").cast("date").alias("DATESURV"))
    rows = member_rows(staged, [claims.DIM_DATE, claims.DIM_POLICE, claims.DIM_INTERMEDIAIRE], ["DATESURV"]).collect()
    got = sorted((r.dimension, r.key[0], *r.attrs, *(r._order or ())) for r in rows)
    assert got == [("dim_date", "2020-01-02"),
                   ("dim_intermediaire", "B1", "a", "f0", 0), ("dim_intermediaire", "B1", "a", "f1", 1),
                   ("dim_intermediaire", "B1", "b", "f0", 2), ("dim_intermediaire", "B1", "b", "f1", 3),
                   ("dim_police", "P0"), ("dim_police", "P1")]


def test_ids_do_not_depend_on_partitioning(spark, tiny):
    from starweave.plans.star_jobs import build_dim_assure
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in build_dim_assure(spark, tiny).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(tuple(r) for r in build_dim_assure(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_single_dimension_path_equals_the_batched_path(spark, tiny):
    from starweave.functions.dates import parse_date
    from starweave.operators.dimensions import (build_dimension, build_dimensions, candidate_members,
                                                distinct_dates)
    from starweave.plans.star_jobs import claims_staged
    staged = claims_staged(spark, tiny)
    for spec in (claims.DIM_INTERMEDIAIRE, claims.DIM_ASSURE, claims.DIM_LIEU_SURV):
        one = build_dimension(candidate_members(staged, spec), spec)
        many = build_dimensions(staged, [spec])[spec.table]
        assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
    roles = list(claims.FAIT_SINISTRE.date_roles.values())
    parsed = staged.select("src_file", "src_line", *[parse_date(c).alias(c) for c in roles])
    one = build_dimension(distinct_dates(parsed, roles), claims.DIM_DATE)
    many = build_dimensions(parsed, [claims.DIM_DATE], roles)["dim_date"]
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))


def test_lookup_key_resolves_or_falls_back_to_unknown(spark):
    from starweave.operators.facts import lookup_key
    spec = claims.DIM_ASSURE
    dim = spark.createDataFrame([(1, "UNKNOWN", "UNK"), (2, "Ana", "AA-1"), (3, "Bo", "BB-2")], spec.schema())
    # Made-up fact rows for the test.
    facts = spark.createDataFrame([("f", 1, "Ana", "AA-1"), ("f", 2, "Ana", None), ("f", 3, "Zed", "ZZ"),
                                   ("f", 4, "Bo", "BB-2")],
                                  "src_file string, src_line long, ASSURE string, IMMATRICULATION_ASSURE string")
    for limit in (10, 0):
        got = {r.src_line: r.fk for r in lookup_key(facts, dim, spec, "fk", 1, broadcast_rows=limit).collect()}
        assert got == {1: 2, 2: 1, 3: 1, 4: 3}
