"""One record per claim out of everything the extracts say about it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import parse_date
from starweave.functions.markers import present
from starweave.sources.tables import EXTRACT_TABLES, read_extracts

# Attributes of a claim record and the names each has in the extracts.
ATTRIBUTES = {
    "claim_no": ("SINISTRE", "NUMESINI"),
    "policy": ("POLICE", "NUMPOLICE"),
    "insured": ("ASSURE",),
    "plate": ("IMMATRICULATION_ASSURE",),
    "broker": ("CODEINTE",),
    "nature": ("CODNATSI",),
    "place": ("LIEUSINI",),
    "occurred": ("DATE_SURVENANCE", "DATESURV"),
}


def _stated(df: DataFrame, names: tuple[str, ...]) -> Column:
    """The value under the first of ``names`` that the extract has; null when it is
    missing, a marker or nothing but spaces."""
    value = next((present(F.col(n)) for n in names if n in df.columns), F.lit(None).cast("string"))
    return F.when(F.trim(value) != "", value)


def consolidate_claim_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per claim number, each attribute from the latest delivery that states it.

    Deliveries are ordered by arrival, file name and line.  Every attribute is
    decided by itself, so a record can mix deliveries; rows of a claim combine
    before the shuffle, so a claim with very many rows costs no more than others.
    """
    extracts = read_extracts(spark, tables_dir, EXTRACT_TABLES).values()
    rows = reduce(DataFrame.unionByName, [
        df.select(F.struct("src_mtime", "src_file", "src_line").alias("arrival"),
                  *[_stated(df, names).alias(a) for a, names in ATTRIBUTES.items()]) for df in extracts])
    rows = rows.withColumn("occurred", parse_date("occurred")).where(F.col("claim_no").isNotNull())
    latest = [F.max_by(a, F.when(F.col(a).isNotNull(), F.col("arrival"))).alias(a)
              for a in ATTRIBUTES if a != "claim_no"]
    return rows.groupBy("claim_no").agg(*latest)
