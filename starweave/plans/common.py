"""Column helpers shared by the report jobs.

Group texts are exact (no trimming, case kept); a null or missing-marker value
forms one null group.  Dates and amounts are read leniently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.functions.amounts import parse_amount
from starweave.functions.dates import parse_date
from starweave.functions.markers import present

SUM_TYPE = "decimal(28,2)"


def text(c: str) -> Column:
    """Exact text, null for a missing marker."""
    return present(F.col(c))


def day(c: str) -> Column:
    """Lenient date of a text column."""
    return parse_date(F.col(c))


def amount(c: str) -> Column:
    """decimal(18,2) of a well-formed amount text, else null."""
    return parse_amount(F.col(c))


def total(c: Column) -> Column:
    """Exact decimal sum."""
    return F.sum(c).cast(SUM_TYPE)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
