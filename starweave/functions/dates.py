"""Date parsing and calendar attributes.

Extract dates come in a few formats.  A value is read with the first format that
matches the whole text as a real calendar date; time of day is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted formats, in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d/M/yyyy")

# Name of each accepted format in quality reports, in the same order.
FORMAT_CLASSES = ("iso_date", "iso_datetime", "month_first", "day_first")

# ISO texts, by format.  Their first ten characters are cast to a date, which takes far less time
# than a parser for the format.
ISO_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z",
}

# The digit shape of the other accepted formats; a parse is only attempted on text of
# that shape, which keeps failed attempts (costly inside the parser) rare.
FORMAT_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_with(c: Column, fmt: str) -> Column:
    if fmt in ISO_SHAPES:
        return F.when(c.rlike(ISO_SHAPES[fmt]), F.substring(c, 1, 10).try_cast("date"))
    parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt))) if "H" in fmt else F.try_to_date(c, fmt)
    shape = FORMAT_SHAPES.get(fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """Lenient read: the first whole-text match among ``formats``, else null."""
    c = _col(c)
    return F.coalesce(*[_parse_with(c, f) for f in formats])


def strict_date_ok(c, formats=DATE_FORMATS) -> Column:
    """True for a true null or a value some format reads; False for anything else."""
    c = _col(c)
    return c.isNull() | parse_date(c, formats).isNotNull()


def date_format_class(c, missing: Column) -> Column:
    """Which accepted format a value follows: missing, one of FORMAT_CLASSES, or malformed."""
    c = _col(c)
    expr = F.when(missing, F.lit("missing"))
    for fmt, name in zip(DATE_FORMATS, FORMAT_CLASSES):
        expr = expr.when(_parse_with(c, fmt).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("malformed"))


def iso_weekday(d) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(_col(d)) + F.lit(1)


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add year, quarter, month, day and ISO weekday of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        "annee": F.year(d),
        "trimestre": F.quarter(d),
        "mois": F.month(d),
        "jour": F.dayofmonth(d),
        "jour_semaine": iso_weekday(d),
    })


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_text(ts) -> Column:
    """An instant as UTC text: yyyy-MM-dd at midnight, else yyyy-MM-dd HH:mm:ss."""
    seconds = F.unix_seconds(_col(ts))
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    tod = F.pmod(seconds, F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", (tod / 3600).cast("int"), ((tod % 3600) / 60).cast("int"),
                            (tod % 60).cast("int"))
    return F.when(tod == 0, day).otherwise(F.concat_ws(" ", day, clock))


def utc_instant(text: str) -> Column:
    """A literal 'yyyy-MM-dd HH:mm:ss' read as a UTC instant."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
