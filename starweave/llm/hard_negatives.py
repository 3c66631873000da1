"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products, searched with the bounds of all-pairs threshold joins.
No pair can score more than the product of its norms, nor gain more in some
dimensions than the product of the norms over just these.  So an index for a
threshold leaves out each row's last dimensions as long as these alone cannot reach
it.  A query gathers partial scores over the indexed dimensions, drops rows that the
remaining norms cannot lift to the threshold, and completes the others.  The
threshold starts high and is lowered until every anchor has what it looks for.

Anchors and rows are dealt to blocks of bounded size, and every block of anchors
meets every block of rows in a task of its own.  A first search finds the positives,
a second one the negatives below each of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.session import materialize

POSITIVES = 5
NEGATIVES = 3
# Percentages of a positive's score between which its negatives score.
WINDOW = (50, 95)
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 256
INDEX_STEP = 8
# Keeps rounding from making a bound too tight.
SLACK = 1 + 1e-9


# Numbers of queries, numbers of rows, and their scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class NormIndex:
    """Vectors, one a row, that can be searched for inner products above a threshold."""

    def __init__(self, vectors: np.ndarray):
        # Strong dimensions first, so that little is left for the last ones.
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.cuts = [*range(0, vectors.shape[1], INDEX_STEP), vectors.shape[1]]
        self.rest = self._rest(self.vectors)

    def _rest(self, vectors: np.ndarray) -> np.ndarray:
        """Norms over the dimensions from each cut on."""
        return np.stack([np.linalg.norm(vectors[:, cut:], axis=1) for cut in self.cuts], axis=1) * SLACK

    def at_least(self, queries: np.ndarray, thresholds: np.ndarray) -> Hits:
        """All pairs that reach their query's threshold."""
        queries = queries[:, self.order]
        rest = self._rest(queries)
        # From which norm on the dimensions after a cut can reach a threshold alone.
        reach = np.where(thresholds[:, None] > 0, thresholds[:, None] / np.maximum(rest, 1e-300), 0).min(axis=0)
        indexed = np.minimum((self.rest >= reach).sum(axis=1), len(self.cuts) - 1)
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
        for level in range(1, len(self.cuts)):
            rows = np.flatnonzero(indexed == level)
            if len(rows):
                cut, vectors = self.cuts[level], self.vectors[rows]
                partial = queries[:, :cut] @ vectors[:, :cut].T
                query, row = np.nonzero(partial + rest[:, level, None] * self.rest[rows, level]
                                        >= thresholds[:, None] - np.abs(thresholds[:, None]) * (SLACK - 1))
                score = partial[query, row] + np.einsum("ij,ij->i", queries[query, cut:], vectors[row, cut:])
                kept = score >= thresholds[query]
                found.append((query[kept], rows[row[kept]], score[kept]))
        return tuple(map(np.concatenate, zip(*found)))


def search(index: NormIndex, queries: np.ndarray, start: np.ndarray, floor: np.ndarray,
           filled: Callable[[Hits], np.ndarray]) -> Hits:
    """Hits of every query down to a threshold at which it is filled, or to its floor.

    ``filled`` tells of all queries whether the given hits are enough for them.
    """
    found = []
    for begin in range(0, len(queries), QUERIES_AT_ONCE):
        waiting = np.arange(begin, min(begin + QUERIES_AT_ONCE, len(queries)))
        share = 1 / 8
        while len(waiting):
            thresholds = start[waiting] + (floor - start)[waiting] * share
            query, row, score = index.at_least(queries[waiting], thresholds)
            query = waiting[query]
            done = np.full(len(queries), share >= 1)
            done |= filled((query, row, score))
            kept = done[query]
            found.append((query[kept], row[kept], score[kept]))
            waiting = waiting[~done[waiting]]
            share = min(2 * share, 1)
    return tuple(map(np.concatenate, zip(*found)))


def _first(groups: np.ndarray, count: int) -> np.ndarray:
    """Whether each entry is among the first ``count`` of its group; groups are sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < count


def _matrices(*columns: pd.Series) -> list[np.ndarray]:
    """The vectors of each column as rows of one width, filled up with zeros."""
    width = max(1, *(len(v) for column in columns for v in column))
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column in zip(matrices, columns):
        for i, vector in enumerate(column):
            matrix[i, :len(vector)] = vector
    return matrices


def _best_first(hits: Hits, ids: np.ndarray) -> Hits:
    """Hits by query, higher scores first, ties by smaller id."""
    query, row, score = hits
    order = np.lexsort((ids[row], -score, query))
    return query[order], row[order], score[order]


def block_positives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The first ``count`` rows of each anchor's label among ``rows``, without its own id."""
    queries, vectors = _matrices(anchors["vector"], rows["vector"])
    ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
    with_label = rows.groupby("label").indices
    found = []
    for label, asking in anchors.groupby("label").indices.items():
        of = with_label.get(label)
        if of is None:
            continue
        index = NormIndex(vectors[of])
        highest = np.linalg.norm(queries[asking], axis=1) * index.rest[:, 0].max() * SLACK

        def others(hits: Hits) -> np.ndarray:
            return ids[of[hits[1]]] != own[asking[hits[0]]]

        hits = search(index, queries[asking], highest, -highest,
                      lambda hits: np.bincount(hits[0][others(hits)], minlength=len(asking)) >= count)
        kept = others(hits)
        query, row, score = _best_first(tuple(x[kept] for x in hits), ids[of])
        kept = _first(query, count)
        found.append(pd.DataFrame({"number": anchors["number"].to_numpy()[asking[query[kept]]],
                                   "positive_id": ids[of[row[kept]]], "positive_score": score[kept]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["number", "positive_id", "positive_score"])


def block_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, window: tuple[int, int]) -> pd.DataFrame:
    """The first ``count`` rows of another label in the window below each positive."""
    queries, vectors = _matrices(anchors["vector"], rows["vector"])
    ids, labels, own = rows["id"].to_numpy(), rows["label"].to_numpy(), anchors["label"].to_numpy()
    positives, = _matrices(anchors["positive_scores"])
    # A window below a negative score is empty.  So is one that only fills up the matrix.
    open_window = (positives >= 0) & (np.arange(positives.shape[1]) < anchors["positive_scores"].map(len).to_numpy()[:, None])
    lowest = np.where(open_window, positives, np.inf).min(axis=1)
    asking = np.flatnonzero(np.isfinite(lowest))
    own, positives, open_window, lowest = own[asking], positives[asking], open_window[asking], lowest[asking]

    def inside(hits: Hits, nth: int) -> np.ndarray:
        query, row, score = hits
        positive = positives[query, nth]
        return (open_window[query, nth] & (labels[row] != own[query])
                & (window[0] * positive <= 100 * score) & (100 * score <= window[1] * positive))

    def filled(hits: Hits) -> np.ndarray:
        return np.all([~open_window[:, nth] | (np.bincount(hits[0][inside(hits, nth)], minlength=len(asking)) >= count)
                       for nth in range(positives.shape[1])], axis=0)

    found = []
    if len(asking):
        # A little lower, so that rounding loses no score at the window's edge.
        floor = lowest * window[0] / 100 / SLACK
        hits = _best_first(search(NormIndex(vectors), queries[asking], lowest * window[1] / 100, floor, filled), ids)
        for nth in range(positives.shape[1]):
            kept = inside(hits, nth)
            query, row, score = (x[kept] for x in hits)
            kept = _first(query, count)
            found.append(pd.DataFrame({"number": anchors["number"].to_numpy()[asking[query[kept]]], "nth": nth,
                                       "negative_id": ids[row[kept]], "negative_score": score[kept]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["number", "nth", "negative_id", "negative_score"])


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "id", label_col: str = "label",
                        vector_col: str = "vector", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Of each anchor, the ``positives`` best other rows of its label are taken, and
    for each of them the ``negatives`` best rows of other labels that score between
    the ``window`` percentages of the positive.  Higher scores come first, ties by
    smaller id.  There are fewer where a label or window has fewer.

    Rows without an id, label or vector, and those with a null or non-finite
    component, take no part.  Repeated rows count once, and rows that share an
    anchor's id are none of its positives.  Vectors of different lengths are
    compared as if zeros followed.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"),
                          vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
                  .dropDuplicates())
    usable = materialize(usable.withColumn("number", F.monotonically_increasing_id()), "vectors")
    total, asking = usable.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (total, asking))
    id_type = usable.schema["id"].dataType.simpleString()

    def dealt(table: DataFrame, blocks: int, other_blocks: int, own: str, other: str) -> DataFrame:
        """Each row in a block of its own kind, once for every block of the other kind."""
        return (table.withColumn(own, F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int"))
                     .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                     .repartition(2 * blocks * other_blocks, "row_block", "anchor_block")
                     .groupBy("row_block", "anchor_block"))

    def in_blocks(anchors: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
        # New names of their own tell these columns from the anchors' ones.
        asked = usable.select(*[F.col(c).alias(c) for c in ("number", "id", "label", "vector")])
        asked = dealt(asked, row_blocks, anchor_blocks, "row_block", "anchor_block")
        asking = dealt(anchors, anchor_blocks, row_blocks, "anchor_block", "row_block")
        return asking.cogroup(asked).applyInPandas(compare, schema)

    def best(of: list[str], kind: str, count: int) -> tuple[Column, Column]:
        rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(f"{kind}_score"), f"{kind}_id"))
        return rank, F.col("rank") <= count

    anchors = usable.where("is_anchor").select("number", "id", "label", "vector")
    near = in_blocks(anchors, lambda a, r: block_positives(a, r, positives),
                     f"number long, positive_id {id_type}, positive_score double")
    rank, among_first = best(["number"], "positive", positives)
    chosen = near.withColumn("rank", rank).where(among_first)
    chosen = materialize(chosen.groupBy("number").agg(F.array_sort(F.collect_list(
        F.struct("rank", "positive_id", "positive_score"))).alias("positives")), "positives")
    below = in_blocks(anchors.join(chosen.select("number", F.col("positives.positive_score").alias("positive_scores")),
                                   "number"),
                      lambda a, r: block_negatives(a, r, negatives, window),
                      f"number long, nth int, negative_id {id_type}, negative_score double")
    rank, among_first = best(["number", "nth"], "negative", negatives)
    named = anchors.select("number", F.col("id").alias("anchor_id")).join(chosen, "number")
    return (below.withColumn("rank", rank).where(among_first).join(named, "number")
                 .withColumn("positive", F.get("positives", F.col("nth")))
                 .select("anchor_id", "positive.positive_id", "rank", "negative_id", "positive.positive_score",
                         "negative_score"))
