"""Warehouse targets.

``ParquetWarehouse`` keeps one Parquet folder per table under a root folder.
Dimensions are appended to; facts are written per ``load_id`` partition, so a
rerun of a load replaces exactly its own facts, and only once the new ones are complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


TEXT_PARTITIONS = ("load_id",)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within one file system, making the folders above its new place."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


class ParquetWarehouse:
    """A folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The stored table, or an empty one with ``schema`` when it does not exist."""
        if self.exists(name):
            stored = self.spark.read.parquet(self.path(name))
            # Spark guesses a type for the names of partition folders; "01" is not 1.
            typed = T.StructType([T.StructField(f.name, T.StringType()) if f.name in TEXT_PARTITIONS else f
                                  for f in stored.schema])
            return stored if typed == stored.schema else self.spark.read.schema(typed).parquet(self.path(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    def read_partition(self, name: str, column: str, value: str) -> DataFrame:
        """Rows of one partition, read from its own folder."""
        return self.spark.read.parquet(f"{self.path(name)}/{column}={value}").withColumn(column, F.lit(value))

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def replace_partition(self, df: DataFrame, name: str, column: str, value: str) -> None:
        """Write ``df`` as the ``column=value`` partition of table ``name``,
        replacing that partition only (readers of the table see ``column``).
        The old rows go before the new ones are written: for tables that one load
        uses alone."""
        df = df.drop(column) if column in df.columns else df
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path(name)}/{column}={value}")

    def publish_partition(self, df: DataFrame, name: str, column: str, value: str) -> None:
        """The same for a table that others read: the old rows stay until the new ones
        are complete.

        New rows are written beside the partition, which two renames then exchange.  A
        failure at any point leaves the old rows in place.  What was replaced is kept
        under ``_replaced`` in the table's folder, which readers skip; whoever runs the
        warehouse decides when it may go.
        """
        df = df.drop(column) if column in df.columns else df
        self._exchange(df, self.path(name), f"{column}={value}", value)

    def publish_table(self, df: DataFrame, name: str) -> None:
        """Replace a whole table in the same way."""
        self._exchange(df, self.root, name, name)

    def _exchange(self, df: DataFrame, folder: str, place: str, label: str) -> None:
        target, version = f"{folder}/{place}", f"{label}-{uuid.uuid4().hex}"
        fresh, old = f"{folder}/_incoming/{version}", f"{folder}/_replaced/{version}"
        df.write.parquet(fresh)
        replaces = path_exists(self.spark, target)
        if replaces:
            rename(self.spark, target, old)
        try:
            rename(self.spark, fresh, target)
        except Exception:
            if replaces:
                rename(self.spark, old, target)
            raise
