"""Array expressions that Spark has no function of its own for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for a row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _totals(values: Column) -> Column:
    """Totals before each value and after the last one; copies the totals at every step."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")),
                       lambda totals, v: F.concat(totals, F.array(F.get(totals, F.size(totals) - 1) + v)))


def running_totals(values: Column) -> Column:
    """Total of the values before each one, as an array of longs.

    Values are totalled in blocks of about the square root of their number, so that
    long arrays take little more than linear time.
    """
    def in_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        begins = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.greatest(width, F.lit(1)))
        inside = F.transform(begins, lambda begin: _totals(F.slice(values, begin, width)))
        return once(inside, lambda blocks: once(
            _totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1))),
            lambda before: F.flatten(F.transform(blocks, lambda b, i: F.transform(
                F.slice(b, 1, F.size(b) - 1), lambda total: total + F.get(before, i))))))
    return once(values, in_blocks)


def match_spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, text) of a pattern's matches, from left to right without
    overlap.  Places count characters from zero, ``end`` is the one after the match.
    The pattern must not match an empty text."""
    def located(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        return once(gaps, lambda gaps: once(running_totals(
            F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: gap + F.length(match))),
            lambda before: F.transform(matches, lambda match, i: F.struct(
                (F.get(before, i) + F.get(gaps, i)).alias("start"),
                (F.get(before, i) + F.get(gaps, i) + F.length(match)).alias("end"), match.alias("text")))))
    none = F.array().cast("array<struct<start:bigint,end:bigint,text:string>>")
    return F.coalesce(once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                           lambda matches: F.when(F.size(matches) > 0, located(matches))), none)
