"""Packing of tokenized documents into training sequences of one length.

Attention costs grow with the square of a document's length, so sequences with
the same number of tokens can differ widely in work.  Each document gets a cost,
linear plus quadratic in its length.  The documents of a window, longest first,
go to the cheapest sequence that still has room.  A document that fits nowhere
is cut to fill the emptiest sequence, and its rest is placed again, so a window
wastes less than one sequence.

Every task packs its own rows window by window: no shuffle, and memory for one
window of tokens only.  A document longer than a sequence first fills whole
sequences of its own.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from starweave.llm.names import unused
from starweave.llm.token_counts import byte_letters

MAX_TOKENS = 4096
WINDOW_SEQUENCES = 256
MAX_WORDS = 500_000  # remembered by one Python worker, some 150 MB
# Work per token, and per pair of tokens that attend to each other.
LINEAR_COST = 1.0
QUADRATIC_COST = 1.0 / 4096


class WordEncoder:
    """Token ids of texts, remembered by word.

    For tokenizers that lower-case, cut text by a pattern that drops white space,
    and merge each piece on its own.  Only blanks and line feeds part words here.
    Words of Latin letters and ASCII signs take a short way through the
    tokenizer's merges; any other word goes through the whole tokenizer.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        with open(path, encoding="utf-8") as f:
            steps = json.load(f)["pre_tokenizer"]["pretokenizers"]
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.letters = byte_letters()
        self.simple = re.compile("[!-;=-~\u00c0-\u017e]*").fullmatch  # no "<": it may begin a special string
        self.by_piece: dict[str, bytes] = {}
        self.by_word: dict[str, bytes] = {"": b""}
        self.max_words = max_words

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else "".join(map(self.letters.__getitem__, piece.encode()))
        ids = np.array([t.id for t in self.merge(shown)], dtype="<u4").tobytes()
        self.by_piece[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if self.simple(word):
            ids = b"".join([self.by_piece.get(p) or self._piece(p) for p in self.pieces(word.lower())])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self.by_word[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.by_word) > self.max_words:
            self.by_word = {"": b""}
        if len(self.by_piece) > self.max_words:
            self.by_piece = {}
        words = text.replace("\n", " ").split(" ")
        known = self.by_word
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            return b"".join([known[w] if w in known else self._word(w) for w in words])


def place(lengths: list[int], capacity: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to the fewest sequences that can hold their tokens.

    Returns (document, start, length, sequence, offset) per piece.  Documents go
    in descending length, ties in order, to the cheapest sequence with room.
    """
    count = -(-sum(lengths) // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        length, doc, start = heapq.heappop(waiting)
        length = -length
        fits = room >= length
        if fits.any():
            target, part = int(np.argmin(np.where(fits, cost, np.inf))), length
        else:
            target = int(np.argmax(room))
            part = int(room[target])
            heapq.heappush(waiting, (part - length, doc, start + part))
        pieces.append((doc, start, part, target, int(capacity - room[target])))
        room[target] -= part
        cost[target] += LINEAR_COST * part + QUADRATIC_COST * part * part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, text_col: str = "text",
                   max_tokens: int = MAX_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    A document is its token ids followed by ``end_id``; a null text counts as
    empty and so yields one token.  Every row gives one or more pieces: the
    input columns without the text, then ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Repeated rows are packed
    each, and input columns with the names of added ones are replaced.
    """
    added = [StructField(n, BinaryType() if n == "ids" else LongType())
             for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
    names = [f.name for f in added]
    rest = [c for c in docs.columns if c != text_col and c not in names]
    schema = StructType([docs.schema[c] for c in rest] + added)
    limit = max_tokens * window_sequences
    held_text = unused(rest, "text")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _shared_encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        ending = np.array([end_id], dtype="<u4").tobytes()
        window: list[tuple] = []  # (other columns, ids, start, tokens of the document)
        held = 0

        def flush():
            nonlocal sequence, held
            out = []
            for doc, start, part, target, offset in place([len(w[1]) // 4 for w in window], max_tokens):
                row, ids, before, total = window[doc]
                out.append((*row, before + start, part, ids[4 * start:4 * (start + part)], total,
                            sequence + target, offset))
            sequence += -(-held // max_tokens)
            window.clear()
            held = 0
            return pd.DataFrame(out, columns=rest + names, dtype=object)

        for batch in batches:
            texts = batch[held_text].tolist()
            rows = batch.drop(columns=held_text).astype(object)
            rows = rows.where(rows.notna(), None).itertuples(index=False, name=None) if rest else iter([()] * len(texts))
            for row, ids in zip(rows, map(encoder.encode, texts)):
                ids += ending
                total, start = len(ids) // 4, 0
                while start < total:
                    # Whole sequences of a long document, then its rest.
                    part = min(max_tokens, total - start)
                    window.append((row, ids[4 * start:4 * (start + part)], start, total))
                    start += part
                    held += part
                    if held >= limit:
                        yield flush()
        if window:
            yield flush()

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias(held_text)
    return docs.select(*[F.col(f"`{c}`") for c in rest], text).mapInPandas(pack, schema)


_ENCODERS: dict[str, WordEncoder] = {}


def _shared_encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
