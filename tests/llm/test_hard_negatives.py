import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import hard_negatives
from starweave.llm.hard_negatives import NormIndex, mine_hard_negatives

SCHEMA = "id long, label string, vector array<double>, rank int, is_anchor boolean"


def plain_negatives(rows, positives=5, negatives=3):
    """The same by scoring every pair."""
    rows = sorted({(i, l, tuple(v)) for i, l, v, *_ in rows
                   if None not in (i, l, v) and all(x is not None and np.isfinite(x) for x in v)})
    found = []
    for anchor, label, vector in rows:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in rows)
        for best, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best]
            found += [(anchor, positive, n + 1, s[1], -best, -s[0]) for n, s in enumerate(inside[:negatives])]
    return sorted(found)


def test_index_finds_every_pair_above_a_threshold():
    rng = np.random.default_rng(5)
    rows = rng.integers(-40, 40, (300, 21)).astype(float)
    rows[::7] = 0
    queries = np.concatenate([rows[:20], np.zeros((2, 21))])
    scores = queries @ rows.T
    for share in (0.99, 0.5, 0.1, 0, -0.3, -1):
        thresholds = share * scores.max(axis=1)
        query, row, score = NormIndex(rows).at_least(queries, thresholds)
        assert set(zip(query.tolist(), row.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(
            scores >= thresholds[:, None]))))
        assert (score == scores[query, row]).all()


@pytest.mark.parametrize("block_rows", [8192, 50])
def test_equals_scoring_every_pair(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(block_rows)
    rows = [(i, "abc"[i % 7 % 3], rng.integers(-6, 7, 9).astype(float).tolist()) for i in range(120)]
    # A group of copies with ties among all labels, one label with a single row, and vectors without any weight.
    rows += [(200 + i, "abc"[i % 3], [3.0] * 9) for i in range(40)]
    rows += [(300, "alone", [1.0] * 9), (303, "a", [0.0] * 9), (306, "b", [0.0] * 9), (309, "b", [])]
    rows += [(400, None, [1.0] * 9), (None, "a", [1.0] * 9), (402, "a", None), (405, "b", [1.0, None]),
             (408, "a", [float("nan")] * 9), (411, "a", [float("inf")] * 9), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, True) for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("id") % 3 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_tables_without_rows_or_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    table = spark.createDataFrame([(1, "a", [1.0], 1, True), (2, "a", [1.0], 1, True)], SCHEMA)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
