"""Missing-value markers.

Extract cells hold placeholder text for a missing value.  The folder loader reads
these as missing, the same tokens pandas treats as NA by default.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts read as missing: whole value, case-sensitive (pandas' default NA tokens).
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """True when the value is null or one of the markers."""
    c = _col(c)
    return c.isNull() | c.isin(list(markers))


def present(c, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """The value itself, or null when it is a marker."""
    c = _col(c)
    return F.when(~c.isin(list(markers)), c)


def nullify_markers(df: DataFrame, columns: Iterable[str] | None = None,
                    markers: Iterable[str] = MISSING_MARKERS) -> DataFrame:
    """Turn markers into null in the given string columns (all string columns by default)."""
    markers = list(markers)
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    columns = set(columns)
    if not markers or not columns:
        return df
    return df.select([present(F.col(f"`{c}`"), markers).alias(c) if c in columns
                      else F.col(f"`{c}`") for c in df.columns])
