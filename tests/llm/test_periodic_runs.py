import numpy as np
import pytest

from starweave.llm.periodic_runs import find_runs, word_runs


def plain_runs(words, min_words, min_repeats):
    """Every run, by comparing the words with themselves at every distance."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                periods.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in periods.items())


@pytest.mark.parametrize("min_repeats", [2, 3, 4])
def test_finds_the_runs_that_a_plain_search_finds(min_repeats):
    rng = np.random.default_rng(min_repeats)
    for _ in range(1500):
        words = rng.integers(0, rng.choice([1, 2, 3, 6]), rng.integers(0, 70)).tolist()
        if words and rng.random() < 0.5:
            begin = int(rng.integers(len(words)))
            period = 1 + (len(words) - begin) // int(rng.integers(3, 11))
            words = [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]
        found = [tuple(r) for r in word_runs(words, 6, min_repeats).tolist()]
        assert found == plain_runs(words, 6, min_repeats), words


def test_nested_and_very_long_runs():
    words = (["a"] * 6 + ["b"]) * 5
    found = [tuple(r) for r in word_runs(words).tolist()]
    assert found == [(0, 6, 1), (0, 35, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1), (28, 6, 1)]
    assert word_runs(list(range(7000)) * 5).tolist() == [[0, 35000, 7000]]


def test_collapses_runs_in_documents(spark, odd_docs, no_docs):
    rows = find_runs(odd_docs.withColumn("runs", odd_docs["doc_id"])).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[0]["runs"] == [] and by_id[0]["collapsed"] == "" and by_id[0]["kept"] == 0
    assert by_id[3]["collapsed"] == "two blanks"
    assert [tuple(r) for r in by_id[14]["runs"]] == [(0, 6000, 1)] and by_id[14]["collapsed"] == "word"
    # The separator U+001C is no white space here.
    assert by_id[13]["collapsed"] == "a\x1cb \x1c c"
    assert find_runs(no_docs).columns == ["doc_id", "source", "kept", "runs", "collapsed"]
    assert find_runs(no_docs).count() == 0
    text_only = spark.createDataFrame([("x y " * 4 + "z",)], "text string")
    assert find_runs(text_only).first()["collapsed"] == "x y z"
