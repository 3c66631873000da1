"""Words that repeat periodically in a text: stuck generators, copied boilerplate.

A run is a stretch of words that repeats with some smallest period and cannot be
extended to either side.  Each run holds its Lyndon root, the smallest rotation of
what repeats, in one of the two orders of the alphabet.  That root is the longest
Lyndon word at its place, so the next smaller suffix tells where it ends.  Suffix
trees of the words and of their reversal, built by Ukkonen's method, then tell how
far the root repeats to both sides: two suffixes agree up to the depth of their
lowest common ancestor, which an Euler tour finds in constant time.

Trees take some 500 bytes a word, so they are only built where a run can be.
In a run, every three words have occurred no more than one period before.  A
stretch of such places that is too short for its distances holds no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4


def suffix_tree(word_ids: list[int]) -> list[dict[int, tuple]]:
    """Suffix tree by Ukkonen's method: the children of each inner node, by first word.

    A child is (first, end, node) of its edge, with ``node`` None for a leaf.  The
    last word must occur nowhere else.
    """
    total = len(word_ids)
    children: list[dict[int, tuple]] = [{}]
    shortcut = [0]
    at = edge = depth = waiting = 0
    for i, word in enumerate(word_ids):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = i
            below = children[at]
            child = below.get(word_ids[edge])
            if child is None:
                below[word_ids[edge]] = (i, total, None)
                if unlinked:
                    shortcut[unlinked] = at
                    unlinked = 0
            else:
                first, end, node = child
                if node is not None and depth >= end - first:
                    at, edge, depth = node, edge + end - first, depth - end + first
                    continue
                middle = first + depth
                if word_ids[middle] == word:
                    depth += 1
                    if unlinked:
                        shortcut[unlinked] = at
                    break
                new = len(children)
                children.append({word_ids[middle]: (middle, end, node), word: (i, total, None)})
                shortcut.append(0)
                below[word_ids[edge]] = (first, middle, new)
                if unlinked:
                    shortcut[unlinked] = new
                unlinked = new
            waiting -= 1
            if at:
                at = shortcut[at]
            elif depth:
                depth -= 1
                edge = i - waiting + 1
    return children


class CommonExtensions:
    """How far any two suffixes of a word sequence agree, in constant time each."""

    def __init__(self, word_ids: np.ndarray):
        tree = suffix_tree([*(word_ids + 1).tolist(), 0])
        # Of the Euler tour, only the shallowest node between two leaves matters.
        leaves, between = [], []
        shallowest = 0
        waiting = [((0, 0, 0), 0, 0)]
        while waiting:
            (first, end, node), above, turn = waiting.pop()
            if turn:
                shallowest = above
            if node is None:
                leaves.append(first - above)
                between.append(shallowest)
                continue
            depth = above + end - first
            below = tree[node]
            waiting.extend((below[word], depth, len(below) - k) for k, word in enumerate(sorted(below, reverse=True), 1))
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.lowest = [np.array(between, dtype=np.int32)]
        while 2 << len(self.lowest) - 1 <= len(leaves):
            half, step = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(half[:-step], half[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from places ``a`` and ``b`` on; the places of a pair differ."""
        ranks = self.rank[a], self.rank[b]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks)
        level = np.frexp(high - low + 1)[1] - 1
        common = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            of = level == k
            common[of] = np.minimum(self.lowest[k][low[of]], self.lowest[k][high[of] - (1 << int(k)) + 1])
        return common


def _next_lower(ranks: list[int]) -> np.ndarray:
    """For each place, the next one with a lower rank; the length where there is none."""
    after = [len(ranks)] * len(ranks)
    higher: list[int] = []
    for i, rank in enumerate(ranks):
        while higher and ranks[higher[-1]] > rank:
            after[higher.pop()] = i
        higher.append(i)
    return np.array(after)


def tree_runs(word_ids: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """(start, length, period) of every run, in order, by suffix trees."""
    n = len(word_ids)
    ahead, back = CommonExtensions(word_ids), CommonExtensions(word_ids[::-1])
    ranks = ahead.rank[:n]
    begin = np.tile(np.arange(n), 2)
    after = np.concatenate([_next_lower(ranks.tolist()), _next_lower((-ranks).tolist())])
    period = after - begin
    roots = (after < n) & (period * min_repeats <= n)
    begin, after, period = begin[roots], after[roots], period[roots]
    end = after + ahead(begin, after)
    # The empty suffix of the reversal stands for what comes before the first word.
    start = begin - back(n - begin, n - after)
    long = end - start >= np.maximum(min_words, min_repeats * period)
    found = np.stack([start, end - start, period], axis=1)[long]
    return np.unique(found, axis=0)


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end places of the stretches in which ``places`` is true."""
    edges = np.diff(places.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def run_zones(word_ids: np.ndarray, min_repeats: int) -> Iterator[tuple[int, int]]:
    """Separate (begin, end) zones that hold every run of six words or more whole."""
    n = len(word_ids) - 2
    if n < 4:
        return
    # Equal hashes of unlike triples only make a zone larger.
    words = word_ids.astype(np.uint64)
    triples = (words[:-2] * np.uint64(0x9E3779B97F4A7C15) + words[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    order = np.argsort(triples, kind="stable")
    again = np.flatnonzero(triples[order[1:]] == triples[order[:-1]])
    distance = np.full(n, n)
    distance[order[again + 1]] = order[again + 1] - order[again]
    near = distance < n
    while near.any():
        begin, end = _stretches(near)
        # A run with period q has at least (min_repeats - 1) * q - 2 such places in a row.
        longest = (end - begin + 2) // (min_repeats - 1)
        kept = near.copy()
        kept[near] = distance[near] <= np.repeat(longest, end - begin)
        if (kept == near).all():
            break
        near = kept
    else:
        return
    covered = np.zeros(len(word_ids) + 1, dtype=np.int64)
    np.add.at(covered, np.maximum(begin - longest, 0), 1)
    np.add.at(covered, end + 2, -1)
    yield from zip(*(x.tolist() for x in _stretches(np.cumsum(covered) > 0)))


def word_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, period) of every run of ``words``, by start, then period."""
    numbers: dict = {}
    word_ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    found = [tree_runs(word_ids[a:b], min_words, min_repeats) + [a, 0, 0] for a, b in run_zones(word_ids, min_repeats)]
    found = np.concatenate([np.empty((0, 3), dtype=np.int64), *found])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that repeat the first period of a run."""
    if not len(runs):
        return words
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]


def _run_column(text: Column, min_words: int, min_repeats: int) -> Column:
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            # bytes.split knows only ASCII white space.
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = word_runs(words, min_words, min_repeats)
            rows.append((*runs.T, b" ".join(_collapsed(words, runs)).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])
    return search(text)


def find_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Every row of ``docs`` without its text, plus two columns.

    ``runs`` lists (start, length, period) in words, by start, then period, of all
    runs with at least ``min_words`` words (six or more) and ``min_repeats`` periods
    (two or more).  ``collapsed`` is the text with one period of each run left and
    single blanks between its words.

    Words are parted by ASCII white space.  Null and empty texts have no runs and
    an empty ``collapsed``.  Repeated rows stay, and input columns named ``runs`` or
    ``collapsed`` are replaced.
    """
    if min_words < 6 or min_repeats < 2:
        raise ValueError("runs need at least six words and two periods")
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "runs", "collapsed")]
    # An array keeps the optimizer from searching each text once for every output column.
    found = F.explode(F.array(_run_column(F.col(f"`{text_col}`"), min_words, min_repeats)))
    searched = docs.select(F.struct(*rest).alias("rest") if rest else F.lit(None).alias("rest"), found.alias("found"))
    runs = F.arrays_zip(F.col("found.start").alias("start"), F.col("found.length").alias("length"),
                        F.col("found.period").alias("period"))
    return searched.select(*(["rest.*"] if rest else []), runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))
