"""Staging: stack extracts of differing layouts and project the loaded columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.markers import MISSING_MARKERS, present


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name; a column a table lacks is null for its rows."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def project_optional(df: DataFrame, columns: Mapping[str, str] | Iterable[str],
                     dtype: str = "string") -> DataFrame:
    """Select ``{target: source}`` (or a list of names); an absent source gives null."""
    if not isinstance(columns, Mapping):
        columns = {c: c for c in columns}
    have = set(df.columns)
    return df.select([
        (F.col(f"`{src}`") if src in have else F.lit(None).cast(dtype)).alias(tgt)
        for tgt, src in columns.items()
    ])


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Empty strings become null; ' ' and '0' are kept."""
    columns = set(columns)
    return df.select([F.nullif(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c)
                      for c in df.columns])


def require_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep rows whose key parts are all present."""
    return df.na.drop(how="any", subset=list(keys))


def stage_rows(extracts: Mapping[str, DataFrame], columns: Iterable[str],
               lineage: Iterable[str] = ("src_file", "src_line"),
               markers: Iterable[str] = MISSING_MARKERS,
               table_col: str | None = "table_name") -> DataFrame:
    """Stack extracts by name and keep ``columns``, markers made null, with lineage.

    Each extract is projected before the union, so its scan reads only the loaded
    columns.
    """
    columns = list(columns)
    lineage = list(lineage)
    markers = list(markers)
    parts = []
    for name, df in extracts.items():
        part = project_optional(df, lineage + columns)
        part = part.select(
            *[F.col(c) for c in lineage],
            *[present(F.col(c), markers).alias(c) for c in columns])
        if table_col:
            part = part.withColumn(table_col, F.lit(name))
        parts.append(part)
    return union_by_name(parts)
