"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint bit tells whether most word shingles of a text have it set in
their hash.  Near copies differ in a few of the 64 bits.

Distances to one vantage point alone separate random fingerprints badly: most of
them lie near 32 bits, within reach of any boundary.  So fingerprints are first
dealt to shards by bit blocks: of ``b`` blocks, at least ``b - distance`` are
equal in any linked pair, and each choice of equal blocks makes one shard key.
Inside a shard a vantage-point tree splits the fingerprints by distance.  A pair
within reach differs by no more than that in its distance to the vantage point,
so fingerprints close to the boundary go to both sides and no pair is lost.

Only distinct fingerprints are compared, and a shard reports links that connect
what belongs together rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.names import unused
from starweave.operators.components import connected_components
from starweave.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
LEAF_ROWS = 256


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as an unsigned number; 0 for a text without words."""
    # bytes.lower and bytes.split know only ASCII letters and white space.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), HASH_SEED)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                         dtype="<u8", count=len(tokens) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))
    return fingerprints(text)


def _leaf_links(points: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """Links that join every two of ``points`` connected by steps within ``reach``."""
    left = points
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            centre = reached.pop()
            near = np.bitwise_count(left ^ centre) <= reach
            if near.any():
                found = left[near]
                yield from zip(repeat(int(centre)), found.tolist())
                reached.extend(found)
                left = left[~near]


def tree_links(points: np.ndarray, reach: int, leaf_rows: int = LEAF_ROWS) -> Iterator[tuple[int, int]]:
    """Links among distinct fingerprints (uint64) by a vantage-point tree."""
    waiting = [points]
    while waiting:
        points = waiting.pop()
        if len(points) > leaf_rows:
            distance = np.bitwise_count(points ^ points[0]).astype(np.int64)
            middle = int(np.median(distance))
            # The nearer end of a linked pair decides its side; the other is at
            # most ``reach`` farther from the vantage point.
            inner, outer = points[distance <= middle + reach], points[distance > middle]
            if len(inner) < 0.9 * len(points):
                waiting += [inner, outer]
                continue
        yield from _leaf_links(points, reach)


def near_links(fingerprints: DataFrame, reach: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) links that connect all distinct fingerprints (column
    ``fingerprint``) within ``reach`` bits of each other, directly or in steps."""
    rows = fingerprints.count()
    # More blocks give longer keys and smaller shards, at the price of more keys.
    blocks = reach + 1
    while (64 * (blocks - reach)) // blocks < rows.bit_length() - 6 and blocks < 2 * reach:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for equal in combinations(range(blocks), blocks - reach):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in equal)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    shards = (fingerprints.select("fingerprint", F.explode(keys).alias("key"))
                          .select("key.choice", "key.bits", "fingerprint")
                          .repartition("choice", "bits").sortWithinPartitions("choice", "bits", "fingerprint"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links: list[tuple[int, int]] = []
        for points in _shards(batches):
            links.extend(tree_links(points, reach))
            if len(links) > 100_000:
                yield _link_frame(links)
                links = []
        if links:
            yield _link_frame(links)

    return shards.mapInPandas(search, "src long, dst long")


def _link_frame(links: list[tuple[int, int]]) -> pd.DataFrame:
    ends = np.array(links, dtype=np.uint64).view(np.int64)
    return pd.DataFrame({"src": ends[:, 0], "dst": ends[:, 1]})


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """Fingerprints of each shard with two or more, from rows sorted by shard."""
    open_key, parts = None, []
    for batch in batches:
        if batch.empty:
            continue
        choice, bits = batch["choice"].to_numpy(), batch["bits"].to_numpy()
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])) + 1
        bounds = [0, *starts.tolist(), len(points)]
        for begin, end in zip(bounds, bounds[1:]):
            key = (choice[begin], bits[begin])
            if key != open_key:
                if sum(map(len, parts)) > 1:
                    yield np.concatenate(parts)
                open_key, parts = key, []
            parts.append(points[begin:end])
    if sum(map(len, parts)) > 1:
        yield np.concatenate(parts)


def _fingerprint_groups(docs: DataFrame, id_col: str, text_col: str, words: int, reach: int) -> tuple[DataFrame, DataFrame]:
    """(id, fingerprint) of every document, and (fingerprint, first_id, component) of
    every distinct fingerprint; a component is named by one of its fingerprints."""
    prints = materialize(docs.select(F.col(f"`{id_col}`").alias("id"),
                                     fingerprint_column(F.col(f"`{text_col}`"), words).alias("fingerprint")),
                         "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(near_links(distinct.select("fingerprint"), reach))
    named = (distinct.join(labels, F.col("fingerprint") == F.col("node"), "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    return prints, named


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, reach: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id that links of at most ``reach`` differing
    bits lead to.  Texts without words, null ones included, have fingerprint zero
    and link like any other.  Repeated rows stay; null ids never name a group
    that has another id.
    """
    prints, named = _fingerprint_groups(docs, id_col, text_col, words, reach)
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = SHINGLE_WORDS, reach: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the group's
    smallest id.  Ids may be null or repeat; unlike texts stay whatever their ids."""
    prints, named = _fingerprint_groups(docs, id_col, text_col, words, reach)
    first = F.struct(F.col("first_id").isNull(), F.col("first_id").alias("id"), "fingerprint")
    leader, leader_print, own_print = (unused(docs.columns, n) for n in ("_leader", "_leader_print", "_print"))
    leaders = (named.groupBy("component").agg(F.min(first).alias("first"))
                    .select(F.col("first.id").alias(leader), F.col("first.fingerprint").alias(leader_print)))
    key = F.col(f"`{id_col}`").eqNullSafe(F.col(leader))
    if prints.groupBy("id").count().where("count > 1").isEmpty():
        return docs.join(leaders, key, "left_semi")
    # An id that repeats does not tell which of its texts leads a group.
    marked = docs.withColumn(own_print, fingerprint_column(F.col(f"`{text_col}`"), words))
    kept = marked.join(leaders, key & (F.col(own_print) == F.col(leader_print)), "left_semi")
    return kept.dropDuplicates([id_col, own_print]).drop(own_print)
