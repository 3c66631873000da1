import numpy as np

from starweave.llm.simhash import drop_near_copies, near_duplicate_groups, simhash, tree_links


def components(points, links):
    label = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_tree_finds_every_group_that_brute_force_finds():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [s ^ np.uint64(1 << int(b)) for s in seeds[:30] for b in rng.integers(0, 64, 12)]
    points = np.unique(np.array([*seeds, *near], dtype=np.uint64))
    brute = [(int(a), int(b)) for a in points for b in points if 0 < np.bitwise_count(a ^ b) <= 3]
    for leaf in (2, 16, 1000):
        links = list((int(a), int(b)) for a, b in tree_links(points, 3, leaf))
        assert set(links) <= set(brute)
        assert components(points.tolist(), links) == components(points.tolist(), brute)


def test_groups_documents(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[5] == group[6] == group[None] == 4 and group[1] == group[2] == 0
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (0, 1, 2)} == {"0" * 16}
    left = drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(group.values()))
    assert near_duplicate_groups(no_docs).count() == 0


def test_unlike_texts_stay_when_ids_are_null_or_repeat(spark):
    # Ids and texts made up for the test.  The last text copies the first under another id.
    texts = ["red apples fall", "blue boats sail", "old clocks tick", "wet dogs bark", "red apples fall"]
    docs = spark.createDataFrame(list(zip([None, None, 7, 7, 3], texts)), "doc_id long, text string")
    left = drop_near_copies(docs)
    assert sorted(r["text"] for r in left.collect()) == sorted(set(texts))
    assert {r["doc_id"] for r in left.where("text = 'red apples fall'").collect()} == {3}


def test_short_texts_hash_their_whole_word_sequence():
    assert simhash("A  b") == simhash("a b") != simhash("b a")
    assert simhash(None) == simhash(" ") == 0
