from starweave.operators.staging import (blank_to_null, project_optional, require_keys, stage_rows,
                                         union_by_name)


def test_union_by_name_fills_absent_columns(spark):
    a = spark.createDataFrame([("1", "2")], "A string, B string")
    b = spark.createDataFrame([("3", "4")], "B string, C string")
    rows = sorted(union_by_name([a, b]).collect(), key=lambda r: r.B)
    assert [tuple(r) for r in rows] == [("1", "2", None), (None, "3", "4")]


def test_project_optional_gives_null_for_absent_sources(spark):
    df = spark.createDataFrame([("x",)], "A string")
    assert [tuple(r) for r in project_optional(df, {"a": "A", "b": "B"}).collect()] == [("x", None)]


def test_blank_to_null_and_require_keys(spark):
    df = spark.createDataFrame([("", "k"), (" ", "k"), ("0", None)], "v string, k string")
    assert [r.v for r in blank_to_null(df, ["v"]).collect()] == [None, " ", "0"]
    assert require_keys(df, ["k"]).count() == 2


def test_stage_rows_nullifies_markers_and_keeps_lineage(spark):
    a = spark.createDataFrame([("f1", 1, "NA", "x")], "src_file string, src_line long, A string, B string")
    b = spark.createDataFrame([("f2", 7, "y")], "src_file string, src_line long, A string")
    rows = stage_rows({"a": a, "b": b}, ["A", "B"]).orderBy("src_file").collect()
    assert [tuple(r) for r in rows] == [("f1", 1, None, "x", "a"), ("f2", 7, "y", None, "b")]


def test_same_multiset_counts_repeats_and_nulls(spark):
    from starweave.operators.sets import same_multiset
    a = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "p string, q string")
    b = spark.createDataFrame([("y", "1"), ("x", None), ("x", None)], "p string, q string")
    c = spark.createDataFrame([("y", "1"), ("x", None)], "p string, q string")
    assert same_multiset(a, b)
    assert not same_multiset(a, c)
    assert not same_multiset(c, a)


def test_tables_are_compared_without_shuffling_their_texts(spark):
    from starweave.operators.sets import multiset_differences
    a = spark.createDataFrame([(1, "a", "bc"), (1, "", None)], "n int, x string, y string")
    b = spark.createDataFrame([(1, "ab", "c"), (1, None, "")], "n int, x string, y string")
    found = multiset_differences(a, b)
    assert found.count() == 4
    assert [kind for _, kind in found.dtypes] == ["int", "binary", "bigint"]
