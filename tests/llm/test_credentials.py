import random
import re

from pyspark.sql import functions as F

from starweave.llm.credentials import find_credentials, linked_parts

# All credentials here are made up for the test.
HEX = "0123456789abcdef" * 2
PATTERNS = {
    "assign": r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
              r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": "(AKIA[A-Z0-9]+)",
    "hex": "([0-9a-f]+)",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def plain_spans(text):
    kinds = list(PATTERNS)
    found = [(m.start(), kinds.index(k), m.end()) for k in kinds for m in re.finditer(PATTERNS[k], text or "")
             if len(m[1]) >= LEAST[k]]
    return [(start, kinds[k], end) for start, k, end in sorted(found)]


def test_spans_equal_plain_patterns(spark):
    random.seed(4)
    pieces = ["token", "Secret", "api_key", "APIKEY", "passwd", '"', "'", " ", ": ", "=", "==", "AKIA", "ABCDEF0123456789",
              HEX, "abc", "é😀", "\n", "x", "secret=ab", "-", "ſecret=abcdefgh"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 25))) for _ in range(800)] + [None, "", f"token={HEX} " * 700]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, linked int")
    rows = find_credentials(docs.withColumn("i", F.col("linked"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row["credentials"]] == plain_spans(texts[row["i"]]), texts[row["i"]]


def linked(spark, text):
    row = find_credentials(spark.createDataFrame([(text,)], "text string")).first()
    return [(s["kind"], text[s["start"]:s["end"]]) for s in row["linked"]]


def test_weak_parts_need_their_complements(spark):
    assert linked(spark, "user: ann\npwd: x7!k\nhost = db.example.org") == [
        ("linked_identifier", "user: ann"), ("linked_secret", "pwd: x7!k"), ("linked_endpoint", "host = db.example.org")]
    assert linked(spark, "user: ann and host = db.example.org") == []
    assert linked(spark, "pwd: x7!k") == []
    # Another paragraph, or too far away.
    assert linked(spark, "user: ann\n \npwd: x7!k") == []
    assert linked(spark, "user: ann" + " word" * 50 + " pwd: x7!k") == []
    # A full credential is a partner and no weak part.
    bare = "wJalr" * 8
    assert linked(spark, f"AKIA{'A1' * 8} {bare}") == [("linked_secret", bare)]
    assert linked(spark, f"login=ann token={HEX}") == [("linked_identifier", "login=ann")]


def test_links_equal_comparing_all_parts(spark):
    random.seed(8)
    roles = ["identifier", "secret", "endpoint"]
    parts = sorted({(n, random.randrange(2), s, s + 5, random.choice(roles), random.random() < 0.7)
                    for n in range(6) for s in random.sample(range(3000), 60)})
    rows = linked_parts(spark.createDataFrame(
        parts, "number long, paragraph int, start long, end long, role string, weak boolean"), 100).collect()
    expected = set()
    for n, paragraph, start, end, role, weak in parts:
        near = {r for m, p, s, _, r, _ in parts if (m, p) == (n, paragraph) and abs(s - start) <= 100} | {role}
        if weak and {"identifier", "secret"} <= near:
            expected.add((n, start, f"linked_{role}", end))
    assert {(r["number"], *s) for r in rows for s in r["linked"]} == expected


def test_empty_table(no_docs):
    found = find_credentials(no_docs)
    assert found.columns == ["doc_id", "source", "kept", "credentials", "linked"] and found.count() == 0
