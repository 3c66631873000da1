import hashlib
import tracemalloc

from starweave.llm.exact_dedup import distinct_texts, drop_exact_copies, fold_text, mark_exact_copies


def test_spilling_gives_the_same_groups_as_memory():
    texts = [str(i % 700).encode() * 20 for i in range(3000)]
    records = [(t, hashlib.sha256(t).digest(), i, 1, 1) for i, t in enumerate(texts)]
    whole = sorted(distinct_texts(iter(records), 1 << 30))
    assert len(whole) == 700 and sum(r[4] for r in whole) == 3000
    assert sorted(distinct_texts(iter(records), 5000)) == whole


def test_marks_and_drops_copies(spark, odd_docs, no_docs):
    rows = mark_exact_copies(odd_docs).collect()
    assert len(rows) == 17
    groups = {}
    for row in odd_docs.collect():
        groups.setdefault(hashlib.sha256(fold_text(row["text"])).hexdigest(), []).append(row["doc_id"])
    for row in rows:
        ids = groups[row["text_sha256"]]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == max((i for i in ids if i is not None), default=None)
    kept = [r["text_sha256"] for r in rows if r["kept"]]
    assert sorted(kept) == sorted(groups)
    left = drop_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(groups)
    assert mark_exact_copies(no_docs).count() == 0


def test_texts_are_released_as_they_go_out():
    def records():
        for i in range(400):
            text = str(i).encode() * 5000
            yield text, hashlib.sha256(text).digest(), i, 1, 1

    tracemalloc.start()
    found = distinct_texts(records())
    next(found)
    full = tracemalloc.get_traced_memory()[0]
    for _ in range(300):
        next(found)
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert left < full / 2
