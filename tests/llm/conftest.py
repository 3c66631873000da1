import pytest

# Texts made up for the tests: nulls, blanks, repeats, odd letters and one long run.
ODD_TEXTS = [None, "", " ", "  two  blanks ", "One two three four.", "ONE TWO THREE FOUR.", "one two three four.",
             "\tx \n y", "it's  they'll <|endoftext|> x<|endoftext|>y", "é" * 300 + " 😀 漢字 ١٢٣", "a" * 5000,
             "É one", "é one", "a\x1cb \x1c c", "word " * 6000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(ODD_TEXTS)]
    # One row repeats whole, and one has no id.
    rows += [(4, ODD_TEXTS[4], "s1", 4), (None, "One two three four.", "s1", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, kept long")
