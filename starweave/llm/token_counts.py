"""Token counts of whole texts by a finite-state transducer.

A byte-level BPE vocabulary is compiled into a deterministic transducer.  It
reads one byte at a time, and every transition carries the number of tokens by
which the byte changes the count of what was read so far.  The construction
rests on a property of BPE: a token sequence is the encoding of its text exactly
if every two neighbours are the encoding of theirs.  So each prefix has one last
token, and a state needs to know only the tokens that may still be extended.
States and transitions are compiled when a text first needs them.  Both, and the
counts of whole words, are forgotten when they outgrow a fixed memory.

Texts are cut into chunks, which any task can count.  A chunk's map is a pair:
the tokens of the words that lie wholly inside, and the open text at its two
ends.  Maps compose by adding the counts and joining the open ends, in any
grouping, so long texts are counted in parallel.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CHARS = 1 << 20
# Remembered words and states of one Python worker, together some 250 MB.
MAX_WORDS = 400_000
MAX_STATES = 400_000

OPEN = struct.Struct("<iii")
CHANGE = 1 << 15  # keeps the change of a count positive where it is stored

# How a byte-level tokenizer cuts text into pieces before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary:
    itself if printable in Latin-1, else the next free letter from code 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens exactly as the tokenizer of ``path`` would."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.letters = byte_letters()
        self.merge = Tokenizer.from_file(path).model.tokenize
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES)
        codes = {letter: byte for byte, letter in self.letters.items()}
        # The vocabulary as a trie over bytes: children, and the token that ends at a node.
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        self.names = {i: token for token, i in spec["model"]["vocab"].items()}
        for number, token in self.names.items():
            if token in special:
                continue
            node = 0
            for byte in map(codes.__getitem__, token):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = number
        self.words: dict[str, int | None] = {}
        self.by_piece: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is written as bytes, one record per position that is still open.
        start = OPEN.pack(0, -1, 0)
        self.states = {start: 0}
        self.open = [start]
        self.arcs: dict[int, int] = {}
        self.adjacent: dict[int, bool] = {}

    def _may_follow(self, left: int, right: int) -> bool:
        if left < 0:
            return True
        known = self.adjacent.get(left << 32 | right)
        if known is None:
            pair = self.merge(self.names[left] + self.names[right])
            known = len(pair) == 2 and pair[0].id == left and pair[1].id == right
            self.adjacent[left << 32 | right] = known
        return known

    def _compile(self, state: int, byte: int) -> int:
        """The transition for ``byte``: the next state and the change of the
        token count, in one number.

        A state lists (trie node, token before it, tokens up to there less all
        tokens so far) for every position from which a token may still grow.
        """
        grown, last, change = [], None, 0
        for node, before, behind in OPEN.iter_unpack(self.open[state]):
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token is not None and self._may_follow(before, token):
                last, change = token, behind + 1
            if self.children[node]:
                grown.append((node, before, behind))
        key = b"".join([OPEN.pack(n, b, d - change) for n, b, d in grown]) + OPEN.pack(0, last, 0)
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = len(self.open)
            self.open.append(key)
        arc = self.arcs[state << 8 | byte] = target << 16 | change + CHANGE
        return arc

    def _piece(self, piece: bytes) -> int:
        state = tokens = 0
        arcs = self.arcs
        for byte in piece:
            arc = arcs.get(state << 8 | byte) or self._compile(state, byte)
            state = arc >> 16
            tokens += (arc & 0xFFFF) - CHANGE
        if len(self.open) > MAX_STATES:
            self._reset()
        return tokens

    def count(self, text: str) -> int:
        """Tokens of ``text``, read byte by byte."""
        if self.special is None:
            parts, specials = [text], 0
        else:
            parts = self.special.split(text)
            specials = len(parts) - 1
        known = self.by_piece
        if len(known) > MAX_WORDS:
            known.clear()
        for part in parts:
            for piece in self.pieces.findall(part):
                n = known.get(piece)
                if n is None:
                    n = known[piece] = self._piece(piece.encode())
                specials += n
        return specials

    def chunk_map(self, chunk: str) -> tuple[int, str]:
        """(tokens wholly inside, open text at both ends) of a piece of a text.

        A piece of text ends wherever a blank follows a character that is not
        white space, whatever stands around it.
        """
        words = chunk.split(" ")
        cache = self.words
        if len(cache) > MAX_WORDS:
            cache.clear()
        tokens, irregular = 0, False
        for word in words[1:-1]:
            n = cache.get(word, -1)
            if n == -1:
                plain = word and not word[0].isspace() and not word[-1].isspace()
                n = cache[word] = self.count(" " + word) if plain else None
            if n is None:
                irregular = True
                break
            tokens += n
        if not irregular and len(words) > 1 and words[0] and words[-1] \
                and not words[0][-1].isspace() and not words[-1][0].isspace():
            return tokens, f"{words[0]} {words[-1]}"
        return self._spaced_map(words)

    def _spaced_map(self, words: list[str]) -> tuple[int, str]:
        """``chunk_map`` where white space of other kinds or in runs joins words."""
        segments, current = [], [words[0]]
        for word in words[1:]:
            if current[-1] and not current[-1][-1].isspace():
                segments.append(" ".join(current))
                current = ["", word]
            else:
                current.append(word)
        segments.append(" ".join(current))
        tokens = 0
        for segment in segments[1:-1]:
            n = self.words.get(segment[1:]) if segment[1:2] != " " else None
            tokens += self.count(segment) if n is None else n
        return tokens, segments[0] + (segments[-1] if len(segments) > 1 else "")


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                 limit: int = 512, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Every row of ``docs`` without its text, plus ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Begin and end tokens are not added; the vocabulary's special strings count
    as one token where they stand in a text.  A null or empty text has none.
    Repeated rows stay.  Input columns with the names of added ones are replaced.
    """
    added = ("n_bytes", "n_tokens", "over_limit")
    rest = [c for c in docs.columns if c != text_col and c not in added]
    names = [f"_in_{i}" for i in range(len(rest))]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    last = F.greatest(F.lit(0), F.floor((F.length("_text") - 1) / chunk_chars)).cast("int")
    chunks = (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(rest, names)], text.alias("_text"))
                  .withColumn("_row", F.monotonically_increasing_id()).withColumn("_last", last)
                  .withColumn("_chunk", F.explode(F.sequence(F.lit(0), "_last")))
                  .withColumn("_text", F.when(F.col("_last") == 0, F.col("_text")).otherwise(
                      F.substring("_text", F.col("_chunk") * chunk_chars + 1, F.lit(chunk_chars)))))
    schema = chunks.drop("_text").schema.add("_bytes", "long").add("_tokens", "long").add("_open", "string")

    def chunk_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = shared_counter(tokenizer_path)
        for batch in batches:
            inner, ends = [], []
            for chunk, lone in zip(batch["_text"], batch["_last"] == 0):
                tokens, ends_text = counter.chunk_map(chunk)
                inner.append(tokens + counter.count(ends_text) if lone else tokens)
                ends.append(None if lone else ends_text)
            sizes = [len(t) if t.isascii() else len(t.encode()) for t in batch["_text"]]
            yield batch.drop(columns="_text").assign(_bytes=sizes, _tokens=inner,
                                                     _open=pd.Series(ends, index=batch.index, dtype=object))

    @F.pandas_udf("long")
    def tokens_of(texts: pd.Series) -> pd.Series:
        counter = shared_counter(tokenizer_path)
        return pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    mapped = chunks.mapInPandas(chunk_maps, schema)
    ends = F.array_join(F.transform(F.array_sort(F.collect_list(
        F.when(F.col("_open").isNotNull(), F.struct("_chunk", "_open")))), lambda c: c["_open"]), "")
    merged = mapped.groupBy("_row").agg(*[F.any_value(n).alias(n) for n in names],
                                        F.sum("_bytes").alias("n_bytes"), F.sum("_tokens").alias("_tokens"),
                                        ends.alias("_ends"))
    return (merged.withColumn("n_tokens", F.col("_tokens") + tokens_of("_ends"))
                  .select(*[F.col(n).alias(c) for c, n in zip(rest, names)], "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit")))


_COUNTERS: dict[str, TokenCounter] = {}


def shared_counter(path: str) -> TokenCounter:
    """One counter per Python worker, so that tasks share what is compiled."""
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]
