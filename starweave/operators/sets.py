"""Set comparisons of whole tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Iterable[str]) -> Column:
    """The first 16 bytes of the SHA-256 of text columns.  Each value goes in with its length, so that only
    equal rows (null equals null) have equal digests."""
    texts = [F.coalesce(F.concat(F.length(f"`{c}`"), F.lit(":"), F.col(f"`{c}`")), F.lit("-")) for c in columns]
    return F.unhex(F.substring(F.sha2(F.concat(*texts), 256), 1, 32))


def multiset_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row for each distinct row that ``a`` and ``b`` do not hold equally often.

    Each distinct row sums +1 per copy in ``a`` and -1 per copy in ``b`` (nulls
    compare equal).  Repeated rows combine before the shuffle, which takes one
    digest of a row's texts instead of the texts.
    """
    cols = [F.col(f"`{c}`") for c in a.columns]
    signed = (a.select(*cols, F.lit(1).alias("_side"))
               .unionByName(b.select(*cols, F.lit(-1).alias("_side"))))
    texts = [c for c, kind in signed.dtypes if kind == "string"]
    keys = [F.col(f"`{c}`") for c in a.columns if c not in texts]
    if texts:
        keys.append(row_digest(texts).alias("_texts"))
    return signed.groupBy(*keys).agg(F.sum("_side").alias("_n")).where(F.col("_n") != 0)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold exactly the same rows, counting repeats."""
    return multiset_differences(a, b).limit(1).count() == 0
