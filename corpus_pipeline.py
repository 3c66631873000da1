"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``; the last returns packed training sequences.  Between
stages the rows are written to the shared work folder, so a lost executor never
sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import exact_dedup, jobs, mixing, packing, quality, simhash, token_counts
from starweave.session import materialize
from starweave.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept; the rules learn from the stored labels."""
    model = jobs.quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.where(F.col("score") >= jobs.MIN_QUALITY).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights, some of them twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, with the documents they come from."""
    return packing.pack_documents(docs.select("doc_id", "text"), token_counts.tokenizer_file("word_bpe_49k.json"),
                                  jobs.SEQUENCE_END)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
