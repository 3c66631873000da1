"""Corpus jobs over the stored tables ``documents``, ``labels`` and ``pages``.

Each takes a session and the folder of the tables, and returns one row per
document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import (credentials, exact_dedup, licenses, mixing, packing, personal_data, quality, simhash,
                           token_counts, warc)
from starweave.session import new_work_dir
from starweave.sources.tables import read_table

SEQUENCE_END = 2
MIN_QUALITY = 0.3


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.tokenizer_file("byte_bpe_50k.json"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, token_counts.tokenizer_file("word_bpe_49k.json"), SEQUENCE_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts per kind and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    # Matches come by kind; each kind of linked span follows, by kind and start.
    spans = F.concat("pattern_spans", F.array_sort("linked_spans"))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("pattern_spans")), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials: counts per kind and all spans."""
    found = credentials.find_credentials(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("credentials", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in credentials.KINDS]
    # Credentials keep their order; linked parts follow them where both start at one place.
    ranked = lambda spans, rank: F.transform(spans, lambda s, i: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), i.alias("nth"), s["kind"].alias("kind"), s["end"].alias("end")))
    spans = F.array_sort(F.concat(ranked(F.col("credentials"), 0), ranked(F.col("linked"), 1)))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("credentials")), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states, with the likeness to their notices."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages as WARC packages and read every record back."""
    pages = read_table(spark, tables_dir, "pages")
    records = warc.read_packages(warc.write_packages(pages, new_work_dir(spark, "web-archives")))
    id_type = pages.schema["page_id"].dataType
    return records.select(F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(id_type).alias("refers_to"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, that no model is trained on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    """Rules learned from a bounded sample of the labels outside the held-out fifth."""
    labels = quality.sample_labels(labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))))
    # The sample has at most a fixed number of rows.
    labels = F.broadcast(labels.select("doc_id", "quality"))
    return quality.fit_quality_rules(docs.select("doc_id", "text").join(labels, "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by rules learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))
