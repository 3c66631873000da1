import regex
from pyspark.sql import functions as F

from starweave.llm.fingerprints import fingerprint_documents, likeness
from starweave.llm.licenses import TEMPLATES, scan_licenses
from starweave.llm.quality import COUNTS, count_text, fit_quality_rules, score_quality
from tests.llm.conftest import ODD_TEXTS


def test_fingerprints_follow_shared_terms(spark, odd_docs, no_docs):
    words = [f"term{i}" for i in range(400)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, 300, 10)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string")
    prints = fingerprint_documents(docs, band=(0.0, 1.0)).select("doc_id", "fingerprint")
    other = prints.select(F.col("doc_id").alias("b"), F.col("fingerprint").alias("fb"))
    alike = {(r["doc_id"], r["b"]): r["near"] for r in prints.where("doc_id = 0").crossJoin(other)
             .withColumn("near", likeness(F.col("fingerprint"), F.col("fb"))).collect()}
    assert alike[0, 30] == 1.0 and alike[0, 1] > alike[0, 5] >= alike[0, 20] == 0.0
    assert fingerprint_documents(odd_docs).where("length(fingerprint) = 256").count() == odd_docs.count()
    assert fingerprint_documents(no_docs).count() == 0


def test_finds_every_template_and_nothing_else(spark, odd_docs, no_docs):
    rows = [(name, f"Some text.\n{t.upper()}\nMore of it.") for name, texts in TEMPLATES.items() for t in texts]
    found = scan_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert all(r["name"] in [hit["license"] for hit in r["licenses"]] for r in found)
    assert scan_licenses(odd_docs).where("size(licenses) > 0").count() == 0
    assert scan_licenses(no_docs).count() == 0


def test_finds_notices_inside_paragraphs_and_full_texts(spark):
    # Texts made up for the test around public licence texts.
    around = "This tool sorts letters by colour. {} Questions are answered on Mondays."
    full = {name: texts[-1] for name, texts in TEMPLATES.items() if len(texts[-1]) > 1000}
    assert set(full) >= {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "MPL-2.0"}
    rows = [("MIT", around.format("Released under the MIT License.")),
            ("MIT", around.format("Released\nunder the\n  MIT License.")),
            *((name, "Copyright 2020 A. Writer\n" + around.format(text)) for name, text in full.items()),
            *((name, "word " * 3000 + " ".join(text.split())) for name, text in full.items())]
    found = scan_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    for row in found:
        assert {hit["license"]: hit["dice"] for hit in row["licenses"]}.get(row["name"]) == 1.0, row["name"]


def test_rules_separate_held_out_texts(spark, odd_docs, no_docs):
    good = [f"The {i} words of this text are plain, short and calm." for i in range(120)]
    bad = [f"BUY NOW {i}!!! $$$ WIN $$$ BIG!!!" for i in range(120)]
    rows = [(t, q, i) for texts, q in ((good, 1), (bad, 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, quality int, n int")
    model = fit_quality_rules(docs.where("n < 80"))
    wrong = score_quality(docs.where("n >= 80"), model).where("(score >= 0.5) != (quality = 1)")
    assert wrong.count() == 0
    scores = [r["score"] for r in score_quality(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    constant = fit_quality_rules(docs.where("quality = 1"))
    assert score_quality(no_docs, constant).count() == 0 and not constant.rules


def test_counts_equal_those_of_patterns():
    space = r" \t\n\x0b\f\r"
    patterns = {
        "words": f"[^{space}]+", "letters": r"(?s).", "capitals": r"\p{Lu}{2,}", "digits": r"\p{N}+",
        "signs": rf"[^\p{{L}}\p{{N}}{space}.,;:'\"?!()\-]+", "shouts": "[!?]+", "stops": "[.,;:]",
        "short_words": f"(?<![^{space}])[^{space}]{{1,3}}(?![^{space}])",
        "long_words": f"(?<![^{space}])[^{space}]{{16}}", "lines": r"\n", "blanks": " "}
    texts = [t or "" for t in ODD_TEXTS] + ["ABC dEF GH!? $$ 12,5%\n(x-y) \u00a0\u2028 A", "\U000e0041 \U0010ffff!", "AB" * 600_000]
    for text in texts:
        counts = dict(zip(COUNTS, count_text(text), strict=True))
        assert counts.pop("variety") == len(set(text.split(" ")))
        assert counts == {name: len(regex.findall(p, text)) for name, p in patterns.items()}, text[:50]
