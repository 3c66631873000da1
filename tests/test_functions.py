import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starweave.functions import (amount_malformed, date_format_class, is_missing,
                                 parse_amount, parse_date, present,
                                 strict_date_ok, with_calendar)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_markers_are_whole_value_and_case_sensitive(spark):
    vals = ["NA", "null", "none", " ", "0", "", "#N/A N/A", "N/A ", None]
    out = one_col(spark, vals).select(present(F.col("v")).alias("p"), is_missing(F.col("v")).alias("m")).collect()
    assert [r.p for r in out] == [None, None, "none", " ", "0", None, None, "N/A ", None]
    assert [r.m for r in out] == [True, True, False, False, False, True, True, False, True]


def test_lenient_dates_take_the_first_whole_text_match(spark):
    vals = ["2021-03-04 10:00:00", "03/04/2021", "13/04/2021", "2021-02-30", "9999-12-31",
            "2023-1-5", " 2023-01-01", "20231405", "n/d", "2021-03-04 25:00:00", None]
    got = [r.d for r in one_col(spark, vals).select(parse_date("v").alias("d")).collect()]
    assert got == [dt.date(2021, 3, 4), dt.date(2021, 3, 4), dt.date(2021, 4, 13), None,
                   dt.date(9999, 12, 31), None, None, None, None, None, None]


def test_iso_dates_are_read_as_by_a_parser_for_their_format(spark):
    vals = ["0000-01-01", "0001-01-01", "1582-10-10", "1900-02-29", "2000-02-29", "2021-13-01", "2021-00-10", "2021-01-01\n",
            "2021-01-01 23:59:59", "2021-01-01 24:00:00", "2021-01-01 10:60:00", "0000-01-01 10:00:00", "2021-01-01T10:00:00"]
    parsed = F.coalesce(F.try_to_date("v", "yyyy-MM-dd"), F.to_date(F.try_to_timestamp("v", F.lit("yyyy-MM-dd HH:mm:ss"))))
    rows = one_col(spark, vals).select(
        "v", parse_date("v").cast("string").alias("got"), parsed.cast("string").alias("expected")).collect()
    assert [(r.v, r.got) for r in rows] == [(r.v, r.expected) for r in rows]


def test_strict_dates_let_only_true_nulls_pass(spark):
    got = [r.ok for r in one_col(spark, [None, "junk", "NA", "2020-01-01"])
           .select(strict_date_ok("v").alias("ok")).collect()]
    assert got == [True, False, False, True]


def test_date_format_classes(spark):
    vals = ["2021-01-02", "2021-01-02 03:04:05", "1/2/2021", "13/2/2021", "2021-02-30", "NA", None]
    got = [r.c for r in one_col(spark, vals).select(date_format_class("v", is_missing("v")).alias("c")).collect()]
    assert got == ["iso_date", "iso_datetime", "month_first", "day_first", "malformed", "missing", "missing"]


def test_amounts_with_too_many_digits_are_malformed(spark):
    vals = ["9999999999999999.99", "10000000000000000", "-00000000000000000000012.5", "0" * 45, "1" * 45, "12\n"]
    rows = one_col(spark, vals).select(parse_amount("v").alias("a"), amount_malformed("v").alias("m")).collect()
    assert [r.m for r in rows] == [r.a is None for r in rows] == [False, True, False, False, True, True]


def test_amounts(spark):
    vals = ["12", "-3.5", "7.25", "1 250,00", "12,5", "-", "1.234", "0", None]
    rows = one_col(spark, vals).select(parse_amount("v").alias("a"), amount_malformed("v").alias("m")).collect()
    assert [r.a for r in rows] == [Decimal("12.00"), Decimal("-3.50"), Decimal("7.25"), None, None, None,
                                   None, Decimal("0.00"), None]
    assert [r.m for r in rows] == [False, False, False, True, True, True, True, False, False]


def test_calendar_uses_iso_weekday(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),), (dt.date(1900, 1, 1),)], "d date")
    rows = with_calendar(df, "d").collect()
    assert [(r.annee, r.trimestre, r.mois, r.jour, r.jour_semaine) for r in rows] == [
        (2023, 1, 1, 1, 7), (2023, 1, 1, 2, 1), (1900, 1, 1, 1, 1)]


def test_utc_helpers_ignore_the_session_time_zone(spark):
    from starweave.functions.dates import utc_date, utc_instant, utc_text
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.range(1).select(utc_instant("2023-05-01 00:00:00").alias("a"),
                                   utc_instant("2023-05-01 08:30:05").alias("b"))
        r = df.select(utc_text("a").alias("ta"), utc_text("b").alias("tb"), utc_date("b").alias("d")).first()
        assert (r.ta, r.tb, r.d) == ("2023-05-01", "2023-05-01 08:30:05", dt.date(2023, 5, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
