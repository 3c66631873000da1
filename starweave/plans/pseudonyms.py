"""Extracts without personal data, for sharing: equal texts keep equal pseudonyms,
so the shared extracts can still be joined and counted."""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.markers import is_missing
from starweave.session import new_work_dir
from starweave.sources.tables import EXTRACT_TABLES, layout_columns, read_table, table_path

PERSONAL_COLUMNS = ("ASSURE", "NOM_BENE", "IMMATRICULATION_ASSURE", "IMMATRICULATION_ASSURE_1", "TELE", "CIN")
# Free text, which can name anybody; it is emptied.
FREE_TEXT_COLUMNS = ("COMMENTAIRE",)
BLOCK_BYTES = 64


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal, from Spark's own hash function."""
    key = secret.encode("utf-8")
    if len(key) > BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    first = F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(first)), 256)


def pseudonym(value: Column, secret: str) -> Column:
    """``P`` and the keyed digest of a present text; missing and blank values stay."""
    blank = is_missing(value) | (F.trim(value) == "")
    return F.when(blank, value).otherwise(F.concat(F.lit("P"), keyed_digest(value, secret)))


def pseudonymize(df: DataFrame, secret: str) -> DataFrame:
    """An extract in its own layout with pseudonyms for personal data and no free text."""
    changed = {c: pseudonym(F.col(c), secret) for c in PERSONAL_COLUMNS if c in df.columns}
    changed |= {c: F.lit(None).cast("string") for c in FREE_TEXT_COLUMNS if c in layout_columns(df)}
    return df.withColumns(changed)


def pseudonymize_extracts(spark: SparkSession, tables_dir: str, secret: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write all four extracts with pseudonyms to ``out_dir``, where every other job
    can read them, and return the replaced columns of each row.

    The same ``secret`` gives the same pseudonyms in a later run; nobody can compute
    them without it.  It appears in the query plan, so keep plans and event logs as
    safe as the extracts.  Without a secret, each run draws one and forgets it.
    """
    secret = secret or secrets.token_hex(32)
    out_dir = out_dir or new_work_dir(spark, "shared-extracts")
    shared = []
    for table in EXTRACT_TABLES:
        pseudonymize(read_table(spark, tables_dir, table), secret).write.mode("overwrite").parquet(
            table_path(out_dir, table))
        df = read_table(spark, out_dir, table)
        columns = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in PERSONAL_COLUMNS]
        shared.append(df.select(F.lit(table).alias("table_name"), "src_file", "src_line", *columns))
    return reduce(DataFrame.unionByName, shared)
