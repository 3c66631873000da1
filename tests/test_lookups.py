from pyspark.sql import functions as F

from starweave.operators import facts as lookups
from starweave.operators.facts import frequent_keys, lookup


def test_frequent_keys_hold_every_key_with_the_share(spark):
    rows = spark.range(10_000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.col("id").cast("string")).alias("a"),
        (F.col("id") % 40).cast("string").alias("b"))
    found = frequent_keys(rows, {"one": [F.col("a")], "two": [F.col("a"), F.lit("x")], "all": [F.col("b")]}, 0.02)
    assert ("hot",) in found["one"] and ("hot", "x") in found["two"]
    assert {(str(i),) for i in range(40)} == set(found["all"])
    assert max(map(len, found.values())) <= 50


def test_frequent_keys_hold_no_rare_key(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("a"))
    assert frequent_keys(rows, {"fk": [F.col("a")]}) == {"fk": [("hot",)]}
    assert frequent_keys(rows.limit(0), {"fk": [F.col("a")]}) == {"fk": []}


def test_a_hot_key_spreads_over_all_tasks(spark):
    # A third of the made-up payments belong to one broker, a sixth to none.
    payments = spark.range(60_000).select(
        F.lit("f").alias("src_file"), F.col("id").alias("src_line"),
        F.when(F.col("id") % 3 == 0, "b7").when(F.col("id") % 6 == 1, None)
         .otherwise(F.concat(F.lit("b"), F.col("id") % 5000)).alias("broker"))
    brokers = spark.range(5000).select((F.col("id") + 10).alias("id"), F.concat(F.lit("b"), "id").alias("code"),
                                       F.when(F.col("id") != 7, F.concat(F.lit("name "), "id")).alias("name"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = frequent_keys(payments, {"fk": [F.col("broker")]})["fk"]
        found = lookup(payments, brokers, [F.col("broker")], ["code"], "id", "fk", 1, False,
                       carry={"name": ("name", "UNK")}, hot=hot)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert max(tasks) < 1.5 * 60_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = found.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found.columns == ["src_file", "src_line", "broker", "fk", "name"] and len(rows) == 60_000
    for r in rows:
        number = None if r["broker"] is None else int(r["broker"][1:])
        assert r["fk"] == (1 if number is None else number + 10)
        assert r["name"] == ("UNK" if number is None else None if number == 7 else f"name {number}")


def test_loads_resolve_the_same_facts_with_and_without_broadcasts(spark, tiny, monkeypatch):
    from starweave.plans import claims
    from starweave.plans.load import CLAIMS_STAR
    from starweave.plans.star_jobs import claims_staged
    from starweave.functions.dates import parse_date
    from starweave.operators.dimensions import build_dimensions
    staged = claims_staged(spark, tiny)
    roles = list(claims.FAIT_SINISTRE.date_roles.values())
    parsed = staged.select(*[parse_date(c).alias(c) if c in roles else F.col(c) for c in staged.columns])
    dims = {table: dim.cache() for table, dim in build_dimensions(parsed, CLAIMS_STAR.all_dimensions, roles).items()}
    facts = [lookups.build_fact(staged, dims, claims.FAIT_SINISTRE, claims.DIM_DATE, broadcast_rows=limit)
             for limit in (1_000_000, 0)]
    assert facts[0].exceptAll(facts[1]).isEmpty() and facts[1].exceptAll(facts[0]).isEmpty()


def test_large_dimensions_share_one_shuffle_of_the_facts(spark):
    from starweave.operators.dimensions import build_dimensions
    from starweave.plans import claims
    # Made-up rows: some lack a key, or one of two key parts.
    columns = [*claims.LOADED_COLUMNS, "src_file", "src_line"]
    keys = {"NUMPOLICE": ["p1", None, "p2"], "ASSURE": ["A", "B", None, "A"], "IMMATRICULATION_ASSURE": ["1", None], "CODEINTE": ["b", ""]}
    rows = [tuple(keys[c][i % len(keys[c])] if c in keys else "f" if c == "src_file" else str(i) if c == "src_line" else None
                  for c in columns) for i in range(24)]
    staged = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    dims = build_dimensions(staged, claims.DIMENSIONS) | build_dimensions(staged.limit(0), [claims.DIM_DATE], ["DATESURV"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookups.build_fact(staged, dims, claims.FAIT_SINISTRE, claims.DIM_DATE, broadcast_rows=0)
        joins = found._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")
        assert joins == len(claims.FAIT_SINISTRE.date_roles) + 1
        got = sorted(map(tuple, found.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    expected = lookups.build_fact(staged, dims, claims.FAIT_SINISTRE, claims.DIM_DATE)
    assert got == sorted(map(tuple, expected.collect()), key=str)
