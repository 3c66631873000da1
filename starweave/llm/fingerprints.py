"""Document fingerprints that survive edits, by I-Match.

Of a text's distinct terms only those in a band of document frequencies count:
neither the words of every text nor the rare ones, typing slips among them.  The
band's terms, sorted, are hashed once for each of several randomised lexicons.
A lexicon comes in nested subsets, each about half as large as the next.  A text
uses the smallest subset that still holds a term of it, so short and long texts
both keep a few terms per lexicon.  The share of equal hashes then follows the
share of common terms.

Everything is built from Spark's own functions.  Document frequencies are
counted in ``SLOTS`` hashed slots, so the lexicon has one size for any corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
LEXICONS = 32
# Shares of all documents between which a term's document frequency must lie.
# A slot gathers rare terms too, but a corpus averaging D distinct terms a text
# fills a slot to D / SLOTS of all texts on average, far below the band.
BAND = (0.002, 0.2)


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case terms (runs of letters and digits)."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def _slot(term: Column) -> Column:
    return term.bitwiseAND(F.lit(SLOTS - 1))


def build_lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """Bit map of the slots whose document frequency lies in ``band``.

    At most (distinct terms of an average text) / ``band[0]`` slots qualify, so
    what reaches the driver does not grow with the corpus.
    """
    slots = docs.select(F.explode(F.array_distinct(F.transform(terms(F.col(f"`{text_col}`")), _slot))).alias("slot"))
    rows = docs.count()
    frequent = (slots.groupBy("slot").count()
                     .where(F.col("count").between(max(2, band[0] * rows), max(2, band[1] * rows))).select("slot"))
    bits = np.zeros(SLOTS, dtype=np.uint8)
    bits[[r[0] for r in frequent.collect()]] = 1
    return np.packbits(bits, bitorder="little").view("<i8")


def fingerprint(text: Column, lexicon: np.ndarray, lexicons: int = LEXICONS) -> Column:
    """Fingerprint of a text: eight hex digits per lexicon.

    Equal texts have equal fingerprints.  A text without any term of the lexicon
    is hashed by its whole term list, and a null text counts as empty.
    """
    table = F.split(F.lit(",".join(map(str, lexicon.tolist()))), ",").cast("array<bigint>")
    found = terms(text)

    def known(term):
        slot = _slot(term)
        word = F.get(table, F.shiftright(slot, 6).cast("int"))
        return F.getbit(word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    def named(value: Column, use) -> Column:
        # Evaluates ``value`` once for a row, however often ``use`` refers to it.
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def hashed(kept: Column, number: Column) -> Column:
        ranks = F.transform(kept, lambda t: F.shiftrightunsigned(F.xxhash64(t, number), 2))
        # The smallest subset with a term of the text: ranks up to a power of two.
        bound = lambda r: F.pow(F.lit(2.0), F.ceil(F.log2(F.array_min(r) + F.lit(1))))
        return named(ranks, lambda r: named(bound(r), lambda b: F.xxhash64(
            F.array_sort(F.filter(r, lambda x: x <= b)))))

    def all_hashes(kept: Column) -> Column:
        numbers = F.array(*[F.lit(i) for i in range(lexicons)])
        return F.array_join(F.transform(numbers, lambda n: F.substring(
            F.lpad(F.hex(hashed(kept, n)), 16, "0"), 9, 8)), "")

    return F.lower(named(found, lambda every: named(F.filter(every, known), lambda kept: all_hashes(
        F.when(F.size(kept) > 0, kept).otherwise(every)))))


def likeness(a: Column, b: Column, lexicons: int = LEXICONS) -> Column:
    """Share of lexicons for which two fingerprints agree, 0 to 1."""
    equal = [(F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8)).cast("int") for i in range(lexicons)]
    return sum(equal[1:], equal[0]) / F.lit(float(lexicons))


def fingerprint_documents(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """``docs`` with a ``fingerprint`` column, its lexicon counted over ``docs``.

    Repeated rows stay and count each; an empty table gives an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col(f"`{text_col}`"), build_lexicon(docs, text_col, band)))
