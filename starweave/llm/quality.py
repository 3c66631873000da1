"""Text quality by a sparse ensemble of rules.

Shallow decision trees over statistics of a text supply candidate rules: every
path from a root to a node is a conjunction of thresholds.  A logistic model with
an L1 penalty weighs the rules and drops most of them.  What is left is compiled
into one Spark column expression over the counts of a text, which are made in one
pass over its characters.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import materialize

# Labelled texts the rules are learned from at most; a seeded share of all.
MAX_TRAINING_ROWS = 40_000
TREES = 12
DEPTH = 3
PENALTY = 0.002


PER_WORD = ("capitals", "digits", "signs", "shouts", "stops", "short_words", "long_words", "lines")
COUNTS = ("words", "letters", *PER_WORD, "blanks", "variety")

# Classes of characters; one character may be in several.
WORD, CAPITAL, DIGIT, SIGN, SHOUT, STOP, LINE, BLANK = (1 << i for i in range(8))
SPACES = " \t\n\x0b\f\r"
PLAIN_MARKS = ".,;:'\"?!()-"
# Scripts and symbols end below this code point; what follows counts as a sign.
LAST_CODE = 0x3FFFF
SLICE = 1 << 20


@cache
def character_classes() -> np.ndarray:
    """The classes of every code point up to the last one."""
    def classes(char: str) -> int:
        if char in SPACES:
            return LINE * (char == "\n") | BLANK * (char == " ")
        kind = unicodedata.category(char)
        sign = kind[0] not in "LN" and char not in PLAIN_MARKS
        return (WORD | CAPITAL * (kind == "Lu") | DIGIT * (kind[0] == "N") | SIGN * sign
                | SHOUT * (char in "!?") | STOP * (char in ".,;:"))

    return np.array([classes(chr(code)) for code in range(LAST_CODE + 1)], dtype=np.uint8)


def count_text(text: str) -> tuple[int, ...]:
    """What is counted in a whole text, in the order of ``COUNTS``.

    Capitals, digits, signs and shouts count as runs, capitals from two on.  Short
    words have up to 3 characters, long ones 16 or more.  Variety is the number of
    distinct pieces between blanks.
    """
    # A slice at a time, since code points take four times the room of their classes.
    parts = [character_classes().take(np.frombuffer(text[i:i + SLICE].encode("utf-32-le", "surrogatepass"), "<u4"),
                                      mode="clip") for i in range(0, len(text), SLICE)]
    # A space at both ends, so that every run has a start and an end.
    chars = np.concatenate([[np.uint8(0)], *parts, [np.uint8(0)]])

    def runs(kind: int) -> int:
        inside = (chars & kind) != 0
        return np.count_nonzero(inside[1:] > inside[:-1])

    capital = (chars & CAPITAL) != 0
    pairs = capital[1:] & capital[:-1]
    edges = np.flatnonzero(np.diff(chars & WORD))
    lengths = edges[1::2] - edges[::2]
    return (len(lengths), len(text), np.count_nonzero(pairs[1:] > pairs[:-1]), runs(DIGIT), runs(SIGN), runs(SHOUT),
            np.count_nonzero(chars & STOP), np.count_nonzero(lengths <= 3), np.count_nonzero(lengths >= 16),
            np.count_nonzero(chars & LINE), np.count_nonzero(chars & BLANK), len(set(text.split(" "))))


def text_counts(text: Column) -> Column:
    """A struct of all counts of a whole text; a null text counts as empty."""
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)

    return counts(F.coalesce(text, F.lit("")))


def text_statistics(count: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Statistics that rules may use, from the counts of a text."""
    words = F.greatest(count("words"), F.lit(1)).cast("double")
    return {"words": F.log1p(words), **{name: count(name) / words for name in ("letters", *PER_WORD)},
            "variety": count("variety") / (count("blanks") + 1)}


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is above, threshold) and its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistic: Callable[[str], Column] = F.col) -> Column:
        holds = F.lit(True)
        for name, above, threshold in self.conditions:
            holds = holds & ((statistic(name) > threshold) if above else (statistic(name) <= threshold))
        return holds


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text.

        The counts are bound to one struct that all rules read.  As plain columns
        they would be copied into every rule, and be made that often, as soon as a
        filter on the score moves down to the scan.
        """
        def weighed(row: Column) -> Column:
            statistics = text_statistics(row.getField)
            total = F.lit(self.intercept)
            for rule in self.rules:
                total = total + F.when(rule.holds(statistics.__getitem__), F.lit(rule.weight)).otherwise(F.lit(0.0))
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

        return F.get(F.transform(F.array(text_counts(text)), weighed), F.lit(0))


def _paths(node, names: list[str], conditions: tuple = ()):
    """Conditions of every node below the root of a fitted tree."""
    if conditions:
        yield conditions
    if node.numDescendants():
        split = node.split()
        name, threshold = names[split.featureIndex()], float(split.threshold())
        yield from _paths(node.leftChild(), names, (*conditions, (name, False, threshold)))
        yield from _paths(node.rightChild(), names, (*conditions, (name, True, threshold)))


def fit_quality_rules(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                      seed: int = 5) -> RuleModel:
    """Learn rules from texts labelled 0 or 1.

    Rows without a label are left out.  With one label only, or no rows, the model
    is a constant: that label's share of the rows, smoothed by one.
    """
    statistics = text_statistics()
    names = list(statistics)
    rows = materialize(labelled.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("double").alias("label"), text_counts(F.col(f"`{text_col}`")).alias("counts")),
        "quality-counts").select("label", "counts.*")
    rows = rows.select("label", *[c.alias(n) for n, c in statistics.items()])
    count, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, count):
        return RuleModel((), _logit((positive + 1) / (count + 2)))
    vectors = rows.withColumn("features", array_to_vector(F.array(*names))).select("label", "features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed,
                                    featureSubsetStrategy="0.5").fit(vectors)
    rules = sorted({p for tree in forest.trees for p in _paths(tree._call_java("rootNode"), names)})
    rules = [Rule(c) for c in rules]
    fired = F.array(*[rule.holds().cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(
        rows.select("label", array_to_vector(fired).alias("features")))
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(tuple(Rule(r.conditions, w) for r, w in zip(rules, weights) if w), float(lasso.intercept))


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def sample_labels(labels: DataFrame, id_col: str = "doc_id", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """About ``max_rows`` of the labels, the same ones every time."""
    share = max_rows / max(1, labels.count())
    return labels if share >= 1 else labels.where(
        F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``score`` column: the probability of quality 1.

    Every text gets a score, null and empty ones too.  Repeated rows stay, and an
    input column named ``score`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    return docs.select(*kept, model.score(F.col(f"`{text_col}`")).alias("score"))
