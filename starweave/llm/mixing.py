"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has served up to its end,
divided by the source's weight.  Serving all queues in the order of these times
and stopping at the word budget gives every source its share; a source that runs
out leaves its share to the others by weight.  A queue holds each document
``max_repeats`` times, one whole pass after another.

The stopping time follows from the sources' totals.  Running totals come in two
levels, over ranges of the shuffled order and then inside each range, so that a
source with a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.session import materialize

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, weight, target) from one (source, source_size) row per source.

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all words.  No target exceeds ``max_repeats`` times its
    source; what is over goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    # Sources fill up in the order of cap / weight.  The service ends at the latest
    # time by which the filled ones and the shares of the rest make up the budget.
    filling = Window.orderBy("_full_at", F.col("source").isNull(), "source")
    filled = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (totals.withColumn("weight", weight)
                  .withColumn("_cap", F.col("source_size") * float(max_repeats))
                  .withColumn("_full_at", F.col("_cap") / F.col("weight"))
                  .withColumn("_end", (F.sum("source_size").over(everything) * float(budget)
                                       - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0)))
                              / (F.sum("weight").over(everything)
                                 - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
                  .withColumn("_stop", F.max(F.when(F.col("_end") <= F.col("_full_at"), F.col("_end")))
                              .over(everything))
                  .withColumn("target", F.when(F.col("_stop").isNull(), F.col("_cap"))
                              .otherwise(F.least("_cap", F.col("_stop") * F.col("weight"))))
                  .select("source", "source_size", "weight", "target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                budget: float = BUDGET, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """(id, source, size, source_size, target, taken) for every document.

    ``taken`` counts the words the mix takes from a document, repeats included.
    The last document of a source is taken in part, so a source's words meet its
    target to within one.  Null sources form one source; a null text has no
    words and is never taken.  Rows that repeat an id are served one after the
    other.  The same input always gives the same mix.
    """
    # The stored sizes are read twice below; the texts only here.
    sizes = materialize(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                                    word_count(F.col(f"`{text_col}`")).alias("size")), "mix-sizes")
    ranges = max(1, sizes.count() // RANGE_ROWS)
    turn = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    sizes = sizes.withColumn("_turn", turn).withColumn("_range", F.floor(
        (F.shiftrightunsigned("_turn", 32) * F.lit(ranges)) / F.lit(float(1 << 32))).cast("long"))
    by_range = sizes.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.select(F.col("source").alias("_source"), F.col("_range").alias("_r"),
                             F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    targets = source_targets(by_range.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, budget, max_repeats)
    starts = starts.join(targets.withColumnRenamed("source", "_s"), F.col("_source").eqNullSafe(F.col("_s")))
    served = Window.partitionBy("source", "_range").orderBy(F.shiftrightunsigned("_turn", 32), "_turn", "id", "size") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = (sizes.withColumn("_within", F.sum("size").over(served))
                   .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r"))))
    # In pass p the document is served from p * source_size + start to that + size.
    start = F.col("_before") + F.col("_within") - F.col("size")
    quota = F.round("target").cast("long")
    parts = [F.greatest(F.lit(0), F.least(F.col("size"), quota - F.col("source_size") * p - start))
             for p in range(max_repeats)]
    taken = parts[0]
    for part in parts[1:]:
        taken = taken + part
    return queued.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
                         "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """``docs`` as often as the mix takes them, whole texts, in their own columns.

    The one document of a source that the mix takes in part stays whole.
    """
    names = {c: f"_in_{i}" for i, c in enumerate(docs.columns)}
    taken = (mix_sources(docs, id_col, text_col, source_col, **options).where("taken > 0")
             .groupBy(F.col(id_col).alias("_id"), F.col("size").alias("_size"), F.col(source_col).alias("_source"))
             .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_times")))
    renamed = docs.toDF(*names.values())
    key, source = F.col(names[id_col]), F.col(names[source_col])
    return (renamed.join(taken, key.eqNullSafe(F.col("_id")) & source.eqNullSafe(F.col("_source"))
                         & (word_count(F.col(names[text_col])) == F.col("_size")))
                   .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
                   .select(*names.values()).toDF(*names))
