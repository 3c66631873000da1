import random
import time

from starweave.llm.licenses import TEMPLATES, scan_licenses


def likeness(text, template):
    """Best Dice coefficient over all windows of words, computed plainly."""
    pairs = lambda t: list(zip(t.lower().split(), t.lower().split()[1:]))
    words, own = pairs(text), set(pairs(template))
    windows = (set(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1))
    return max((2 * len(w & own) / (len(w) + len(own)) for w in windows), default=0)


def test_windows_equal_a_plain_comparison(spark):
    rng = random.Random(5)
    templates = {"one": ("a b c d e a b f g h",), "two": ("c a d b e f", "g h g a c")}
    texts = []
    for _ in range(150):
        words = " ".join(rng.choice([*[t for ts in templates.values() for t in ts], "x y", "a b"]) for _ in range(3)).split()
        texts.append(" ".join(rng.choice("abcdefghxy") if rng.random() < 0.15 else w for w in words))
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, _pairs int")
    found = scan_licenses(rows.withColumn("copy", rows.text), templates=templates, min_dice=0.8).collect()
    hits = 0
    for r in found:
        best = {name: max(likeness(r["copy"], t) for t in ts) for name, ts in templates.items()}
        expected = {name: round(d, 9) for name, d in best.items() if d >= 0.8}
        assert {name: round(d, 9) for name, d in r["licenses"]} == expected, r["copy"]
        hits += len(expected)
    assert 50 < hits < 300


def test_a_long_text_of_changed_licences_takes_little_time(spark):
    full = max(TEMPLATES["GPL-3.0"], key=len).split()
    changed = " ".join("changed" if i % 12 == 0 else w for i, w in enumerate(full * 10))
    rows = spark.createDataFrame([("GPL-3.0", changed), ("none", "two words")], "name string, text string")
    begin = time.monotonic()
    found = {r["name"]: [f["license"] for f in r["licenses"]] for r in scan_licenses(rows).collect()}
    assert found["none"] == [] and "GPL-3.0" in found["GPL-3.0"]
    assert time.monotonic() - begin < 120
