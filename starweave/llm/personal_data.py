"""Personal data in texts: patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
People also repeat such data in forms that no pattern accepts: a phone number
without its country code, a card number with a typing slip, a user name alone.
A conditional random field labels these tokens.  Its chain links neighbouring
tokens, and its skip edges link distant ones that are repeated or similar and so
should carry the same label.  Loopy message passing spreads the labels that the
patterns are sure of.

The field's emission weights are counted over the whole corpus: how often tokens
of one shape lie inside each kind of match, and how often outside.  They are held
within bounds: however large the corpus, one link to a match outweighs a shape
that is common outside, and no shape makes a token personal data without a link.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Log-odds that two linked tokens carry the same label.
CHAIN_AGREEMENT = 0.3
SKIP_AGREEMENT = 4.0
# Bounds of the log-odds of a shape against each kind.  The lower exceeds what two
# neighbours add; the upper, with two neighbours against it, stays below one skip edge.
LEAST_AGAINST, MOST_AGAINST = 1.0, 3.0
MIN_SHARED = 6  # characters that make two tokens similar
LONG_FORM = 64  # characters from which on similar tokens are found by their halves
MIN_USER = 3  # characters of a user name that is repeated exactly
MAX_DIGITS = 19
MAX_SWEEPS = 20

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9][0-9.]*")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
HINT = re.compile(r"[0-9@]")
NUMBER = re.compile(r"[(+]*[0-9][0-9().-]*[,;:!?]*")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = ord(d) - 48
        total += n if i % 2 == 0 else (2 * n if n < 5 else 2 * n - 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    # From each @ outwards: a search for the local part first would go over a
    # long run of letters once for each of them.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def _addresses(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        start, parts = run.start(), []
        for part in run[0].split("."):
            if part:
                parts.append((start, part))
            else:
                parts = []
            if len(parts) == 4:
                if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for _, p in parts):
                    yield "ip", parts[0][0], start + len(part)
                parts = []
            start += len(part) + 1


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches, by kind and then start."""
    spans = list(_emails(text))
    if HINT.search(text):
        spans += _addresses(text)
        for m in DIGITS.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                      if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def shape(token: str) -> str:
    """What a token looks like: amount of digits, letters, and telling signs."""
    digits = sum("0" <= c <= "9" for c in token)
    return f"{min(digits, 20)}{'a' if any(c.isalpha() for c in token) else ''}" + "".join(
        sign for sign in "@.-+" if sign in token)


def _core(token: str) -> str:
    return "".join(c for c in token.lower() if c.isalnum())


def _shortened(form: str) -> set[str]:
    """The form and all that lack one of its characters; forms one edit apart share one."""
    return {form, *(form[:i] + form[i + 1:] for i in range(len(form)))}


def _halves(form: str, length: int) -> Iterator[tuple[int, int, str]]:
    """Both ends of a form, as long as the halves of one of ``length``.  Forms one edit
    apart share an end, which takes little memory however long they are."""
    half = length // 2
    yield length, 0, form[:half]
    yield length, 1, form[half - length:]


def _one_edit(a: str, b: str) -> bool:
    """Whether one inserted, missing or replaced character at most tells two forms apart."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]


class _Known:
    """Forms in which the matches of a text may be repeated, with the matches they stand for."""

    def __init__(self, text: str, spans: list[Span]):
        self.exact: dict[str, dict[str, int]] = defaultdict(dict)
        self.near: dict[str | tuple[int, int, str], set[str]] = defaultdict(set)
        slips = set()
        for n, (kind, start, end) in enumerate(spans):
            value = text[start:end].lower()
            forms = {w for w in re.split(r"[^0-9a-z]+", value) if len(w) >= MIN_SHARED}
            if kind == "email":
                user = _core(value.split("@")[0])
                whole = {user} if len(user) >= MIN_USER else set()
            else:
                digits = "".join(c for c in value if "0" <= c <= "9")
                whole = {digits, digits[-10:]} if len(digits) >= MIN_SHARED else set()
                forms |= {d[-7:] for d in whole}
            if kind != "ip":
                slips |= {w for w in whole if len(w) >= MIN_SHARED}
            for form in forms | whole:
                # One match of each kind is enough to tie a repeat to.
                self.exact[form].setdefault(kind, n)
        for form in slips:
            for key in _halves(form, len(form)) if len(form) > LONG_FORM else _shortened(form):
                self.near[key].add(form)
        self.lengths = set(map(len, slips))

    def matches(self, form: str) -> set[int]:
        """Numbers of the matches that ``form`` repeats, or else of those one edit away."""
        if form in self.exact:
            return set(self.exact[form].values())
        lengths = self.lengths.intersection(range(len(form) - 1, len(form) + 2))
        if len(form) < MIN_SHARED or not lengths:
            return set()
        keys = [key for length in lengths if length > LONG_FORM for key in _halves(form, length)]
        if min(lengths) <= LONG_FORM:
            keys += _shortened(form)
        return {n for key in keys for known in self.near.get(key, ())
                if _one_edit(form, known) for n in self.exact[known].values()}


def _tokens(text: str, spans: list[Span], known: _Known | None = None) -> list[tuple[int, int, int, int]]:
    """(position, start, end, label) of tokens that hold a digit or an @, or that
    repeat a part of a match; the label is a kind's number, or -1 outside matches."""
    known = known or _Known(text, spans)
    inside = sorted((start, end, KINDS.index(kind)) for kind, start, end in spans)
    found, i = [], 0
    for position, m in enumerate(TOKEN.finditer(text)):
        while i < len(inside) and inside[i][1] <= m.start():
            i += 1
        label = inside[i][2] if i < len(inside) and inside[i][0] < m.end() else -1
        if label >= 0 or HINT.search(m[0]) or (spans and known.matches(_core(m[0]))):
            found.append((position, *m.span(), label))
    return found


def _joined(text: str, nodes: list[tuple[int, int, int, int]],
            known: _Known) -> Iterator[tuple[int, int, int, int, int, set[int]]]:
    """(first position, last position, start, end, label, repeated matches) of every
    node, where neighbouring numbers that repeat a match together are one node."""
    i = 0
    while i < len(nodes):
        position, start, end, label = nodes[i]
        repeated = known.matches(_core(text[start:end])) if label < 0 else set()
        last, digits, first = i, "", None
        sure = _core(text[start:end]) in known.exact
        for j in range(i, len(nodes)):
            at, a, b, other = nodes[j]
            if other >= 0 or at != position + j - i or not NUMBER.fullmatch(text, a, b):
                break
            digits += "".join(c for c in text[a:b] if "0" <= c <= "9")
            first = first or len(digits)
            if len(digits) > MAX_DIGITS + 1:
                break
            # An equal number goes before one with a slip, also if it starts a token later.
            exact = digits in known.exact
            if j > i and (exact or not sure and digits[first:] not in known.exact) and (more := known.matches(digits)):
                last, end, repeated, sure = j, b, more, exact
        yield position, nodes[last][0], start, end, label, repeated
        i = last + 1


def shape_counts(docs: DataFrame, text_col: str = "text") -> dict[str, list[int]]:
    """Tokens of each shape outside and inside matches, over all texts.

    There are a few hundred shapes at most, whatever the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text and HINT.search(text):
                    counts.update((shape(text[start:end]), label + 1)
                                  for _, start, end, label in _tokens(text, pattern_spans(text)))
        yield pd.DataFrame([(s, k, n) for (s, k), n in counts.items()], columns=["shape", "label", "n"])

    rows = (docs.select(F.col(f"`{text_col}`").alias("text")).mapInPandas(count, "shape string, label int, n long")
                .groupBy("shape", "label").agg(F.sum("n").alias("n")).collect())
    table: dict[str, list[int]] = defaultdict(lambda: [0] * (len(KINDS) + 1))
    for row in rows:
        table[row["shape"]][row["label"]] = row["n"]
    return dict(table)


def emission_weights(counts: dict[str, list[int]]) -> dict[str, list[float]]:
    """Log-odds of each label against "outside" among the tokens of a shape, within bounds.

    The empty shape holds those of all tokens, for shapes never counted.
    """
    counts = counts | {"": [sum(n) for n in zip(*counts.values())] or [0] * (len(KINDS) + 1)}
    against = lambda outside, n: min(max(math.log((outside + 1) / (n + 1)), LEAST_AGAINST), MOST_AGAINST)
    return {s: [0.0, *(-against(row[0], n) for n in row[1:])] for s, row in counts.items()}


def linked_spans(text: str, spans: list[Span], weights: dict[str, list[float]]) -> list[Span]:
    """Tokens outside ``spans`` that the field labels as one of the kinds.

    Their kinds read ``<kind>_mention``.  Without a pattern match in the text, no
    label spreads and nothing is found.
    """
    if not spans:
        return []
    known = _Known(text, spans)
    nodes = list(_joined(text, _tokens(text, spans, known), known))
    # Every repeat is tied to a token of the match itself, so that no number of
    # repeats weakens what the match tells.
    holder, open_spans = {}, sorted(range(len(spans)), key=lambda n: spans[n][1])
    i = 0
    for n in open_spans:
        while nodes[i][3] <= spans[n][1]:
            i += 1
        # A token may touch two matches; it has the label of one of them.
        if nodes[i][4] == KINDS.index(spans[n][0]):
            holder[n] = i
    skips = {(holder[m], n) for n, node in enumerate(nodes) for m in node[5] if m in holder}
    if not skips:
        # Shapes and neighbours alone never outweigh LEAST_AGAINST.
        return []
    labels = len(KINDS) + 1
    unary = np.empty((len(nodes), labels))
    for i, (_, _, start, end, label, _) in enumerate(nodes):
        if label >= 0:
            unary[i] = -1e9
            unary[i, label + 1] = 0.0
        else:
            unary[i] = weights.get(shape(text[start:end]), weights[""])
    edges = [(i, i + 1, CHAIN_AGREEMENT) for i in range(len(nodes) - 1) if nodes[i + 1][0] == nodes[i][1] + 1]
    edges += [(a, b, SKIP_AGREEMENT) for a, b in skips]
    belief = _propagate(unary, edges)
    found = []
    for (_, _, start, end, label, _), row in zip(nodes, belief):
        best = int(np.argmax(row))
        if label < 0 and best:
            while not text[start].isalnum():
                start += 1
            while not text[end - 1].isalnum():
                end -= 1
            found.append((f"{KINDS[best - 1]}_mention", start, end))
    return found


def _propagate(unary: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """Loopy belief propagation: log beliefs of every node's labels."""
    source = np.array([e[0] for e in edges] + [e[1] for e in edges])
    target = np.array([e[1] for e in edges] + [e[0] for e in edges])
    gain = np.expm1(np.array([e[2] for e in edges] * 2))[:, None]
    back = np.r_[len(edges):2 * len(edges), 0:len(edges)]
    messages = np.zeros((len(source), unary.shape[1]))
    for _ in range(MAX_SWEEPS):
        belief = unary.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        # A label's support: the sender's total mass, and more of it for agreement.
        new = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max()
        messages = 0.5 * messages + 0.5 * new
        if change < 1e-3:
            break
    belief = unary.copy()
    np.add.at(belief, target, messages)
    return belief


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, plus ``pattern_spans`` and
    ``linked_spans``: arrays of (kind, start, end) in code points, end exclusive.

    A null or empty text has no spans.  Repeated rows stay, and input columns
    with the names of added ones are replaced.
    """
    weights = emission_weights(shape_counts(docs, text_col))
    rest = [c for c in docs.columns if c not in (text_col, "pattern_spans", "linked_spans")]
    spans_type = "array<struct<kind:string,start:bigint,end:bigint>>"

    @F.pandas_udf(f"struct<pattern_spans:{spans_type},linked_spans:{spans_type}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        base = [pattern_spans(t) if t else [] for t in texts]
        more = [linked_spans(t, b, weights) if b else [] for t, b in zip(texts, base)]
        as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        return pd.DataFrame({"pattern_spans": pd.Series(list(map(as_rows, base)), dtype=object),
                             "linked_spans": pd.Series(list(map(as_rows, more)), dtype=object)})

    found = docs.select(*[F.col(f"`{c}`") for c in rest], find(F.col(f"`{text_col}`")).alias("_found"))
    return found.select(*[F.col(f"`{c}`") for c in rest], "_found.pattern_spans", "_found.linked_spans")
