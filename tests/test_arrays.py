import re

import pytest
from pyspark.sql import functions as F

from starweave.functions.arrays import match_spans, running_totals


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 9, 10, 1000])
def test_running_totals(spark, size):
    values = [(7 * i) % 11 - 3 for i in range(size)]
    row = spark.createDataFrame([(values,)], "values array<int>").select(running_totals(F.col("values"))).first()
    assert row[0] == [sum(values[:i]) for i in range(size)]


def test_match_spans_count_characters(spark):
    texts = ["", "none", "a1", "12 b 3", "é😀7漢 88", "5" * 40, "x1 " * 500, None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", match_spans(F.col("text"), "[0-9]+").alias("spans")).collect()
    for text, spans in rows:
        assert [tuple(s) for s in spans] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", text or "")]
