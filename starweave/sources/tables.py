"""Extract tables stored as Parquet, one folder or file per table.

Each extract table keeps the layout's columns as text followed by lineage:
``src_file`` (delivered file name), ``src_line`` (1-based line in that file) and
``src_mtime`` (arrival time of the file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The four claim extracts, in the order the folder loader stacks them.
EXTRACT_TABLES = ("claim_payments", "claim_reopenings", "claim_openings", "claim_closures")

LINEAGE = ("src_file", "src_line", "src_mtime")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; projection and filters later push down to the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_extract(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def read_extracts(spark: SparkSession, tables_dir: str,
                  names=EXTRACT_TABLES) -> dict[str, DataFrame]:
    return {n: read_extract(spark, tables_dir, n) for n in names}


def layout_columns(df: DataFrame) -> list[str]:
    """The layout columns of an extract: every column before ``src_file``."""
    cols = df.columns
    return cols[: cols.index("src_file")] if "src_file" in cols else list(cols)
