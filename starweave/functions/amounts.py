"""Amount parsing.

An amount is an optional minus, digits, and optionally a point with one or two
digits.  Anything else present ('1 250,00', '12,5', '-') is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(18,2)"
# An amount with no more digits than that type holds.
FITTING_PATTERN = r"^-?0*[0-9]{1,16}(\.[0-9]{1,2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, dtype: str = AMOUNT_TYPE) -> Column:
    """decimal(18,2) for a well-formed amount, else null."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(dtype))


def amount_malformed(c) -> Column:
    """True for a present (non-null) value that is not a well-formed amount or has
    more digits than the amount type holds.

    Apply it after markers are made null, so markers are missing, not malformed.
    """
    c = _col(c)
    return c.isNotNull() & ~c.rlike(FITTING_PATTERN)
