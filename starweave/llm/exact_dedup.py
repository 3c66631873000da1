"""Exact deduplication of texts by Grace hashing.

Texts are equal when they are identical after lower-casing A-Z.  Every input
task first reduces its own rows to one record per distinct text, so a text that
a third of all rows share reaches the shuffle once per task.  The records are
then partitioned by digest and resolved in a hash table that compares complete
contents.  A bucket that outgrows its memory is split into spill files by
further hash bits, and each file is resolved on its own, again splitting if it
must.  Only groups of two or more texts are joined back to the documents.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starweave.session import materialize

# Bytes of distinct text one task keeps in its table before it spills.
TABLE_BYTES = 64 << 20
SPILL_FILES = 16


def _merged(a: tuple, b: tuple) -> tuple:
    """Two (digest, largest id, rows with that id, rows) records as one; a null id is smallest."""
    digest, id_a, with_a, rows_a = a
    _, id_b, with_b, rows_b = b
    if id_a == id_b:
        return digest, id_a, with_a + with_b, rows_a + rows_b
    if id_b is None or (id_a is not None and id_a > id_b):
        return digest, id_a, with_a, rows_a + rows_b
    return digest, id_b, with_b, rows_a + rows_b


def distinct_texts(records: Iterable[tuple], table_bytes: int = TABLE_BYTES,
                   level: int = 0) -> Iterator[tuple]:
    """Merge (content, digest, largest id, its rows, all rows) records of equal content.

    The table is an open-addressing hash table keyed by the whole content.  When
    it holds more than ``table_bytes``, it and the remaining records go to spill
    files chosen by the digest's byte number ``level``, and every file is
    resolved recursively.  Equal contents always meet in the same file.  The
    files live in a temporary folder of the task and are gone when it ends.
    """
    table: dict[bytes, tuple] = {}
    held = 0
    records = iter(records)
    for content, *value in records:
        known = table.get(content)
        if known is None:
            held += len(content) + 200
            table[content] = tuple(value)
        else:
            table[content] = _merged(known, tuple(value))
        # Thirty-two levels use up the digest; one text alone never needs a split.
        if held > table_bytes and len(table) > 1 and level < 32:
            break
    else:
        # Each record leaves the table as it goes out, so that no text is held twice.
        while table:
            content, value = table.popitem()
            yield content, *value
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        files = [open(f"{folder}/{i}", "w+b") for i in range(SPILL_FILES)]
        try:
            def spill(record):
                pickle.dump(record, files[record[1][level] % SPILL_FILES], pickle.HIGHEST_PROTOCOL)

            while table:
                content, value = table.popitem()
                spill((content, *value))
            for record in records:
                spill(record)
            for file in files:
                file.seek(0)
                yield from distinct_texts(_unspill(file), table_bytes, level + 1)
                file.truncate(0)
        finally:
            for file in files:
                file.close()


def _unspill(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def fold_text(text: str | None) -> bytes:
    """UTF-8 bytes with only A-Z lower-cased (bytes.lower leaves all others)."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _batches(records: Iterator[tuple], schema: pa.Schema, first: int,
             batch_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0

    def batch():
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for r in records:
        rows.append(r[first:])
        held += len(r[0]) + 100
        if held > batch_bytes:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row at a time, so that a batch is not held as Python objects as well."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: (text_sha256, keep_id, keep_rows, group_size).

    ``keep_rows`` counts the rows that carry ``keep_id``.
    """
    id_type = docs.schema[id_col].dataType
    values = f"digest binary, keep_id {id_type.simpleString()}, keep_rows long, group_size long"
    digests = pa.schema([("digest", pa.binary()), ("keep_id", to_arrow_type(id_type)), ("keep_rows", pa.int64()),
                         ("group_size", pa.int64())])
    contents = digests.insert(0, pa.field("content", pa.binary()))

    def within_task(batches):
        folded = ((key, fold_text(text)) for key, text in _rows(batches))
        records = ((content, hashlib.sha256(content).digest(), key, 1, 1) for key, content in folded)
        yield from _batches(distinct_texts(records, table_bytes), contents, 0)

    def across_tasks(batches):
        yield from _batches(distinct_texts(_rows(batches), table_bytes), digests, 1)

    local = (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
                 .mapInArrow(within_task, f"content binary, {values}"))
    return (local.repartition("digest").mapInArrow(across_tasks, values)
                 .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "keep_rows",
                         "group_size"))


def text_digest(text: Column) -> Column:
    """SHA-256 of the folded text in lower-case hex."""
    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(fold_text(t)).hexdigest() for t in texts], dtype=object)
    return digest(text)


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep_text: bool = False, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` plus ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays.  A null text counts as
    empty, and a null id is smaller than any other.  Where several rows carry
    both the kept id and the text, one of them is marked ``kept``.  Input
    columns with the names of added ones are replaced, and the text is left out
    unless ``keep_text`` is set.  An empty table gives an empty result.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    groups = materialize(copy_groups(docs, id_col, text_col, table_bytes).where("group_size > 1"),
                         "copy-groups")
    rest = [F.col(f"`{c}`") for c in docs.columns
            if c not in added and (keep_text or c != text_col)]
    key = F.col(f"`{id_col}`")
    marked = (docs.withColumn("text_sha256", text_digest(F.col(f"`{text_col}`")))
                  .select(*rest, "text_sha256").join(groups.drop("keep_rows"), "text_sha256", "left")
                  .withColumn("keep_id", F.when(F.col("group_size").isNull(), key)
                                          .otherwise(F.col("keep_id")))
                  .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
                  .withColumn("kept", key.eqNullSafe(F.col("keep_id"))))
    if not groups.where("keep_rows > 1").isEmpty():
        # Only a table that repeats ids needs to choose among rows of one id.
        same = Window.partitionBy(key, "text_sha256").orderBy(F.xxhash64(*rest))
        marked = marked.withColumn("kept", F.col("kept") & (F.row_number().over(same) == 1))
    return marked.select(*rest, *added)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, in its own columns."""
    names = {c: f"_in_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.toDF(*names.values())
    marked = mark_exact_copies(renamed, names[id_col], names[text_col], keep_text=True)
    return marked.where("kept").select(*names.values()).toDF(*names)
