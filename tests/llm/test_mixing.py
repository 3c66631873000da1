from starweave.llm.mixing import mix_sources, mixed_documents, source_targets


def test_full_sources_leave_their_share_to_the_others(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), (None, 400)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in source_targets(totals).collect()}
    # 2115 words: a and the null source are taken twice, b gets the rest.
    assert targets == {"a": 20.0, "b": 1295.0, None: 800.0}


def test_taken_words_meet_the_targets(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_source = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault((r["source"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert mix_sources(no_docs).count() == 0


def test_the_mix_does_not_depend_on_partitions(odd_docs):
    key = lambda df: sorted(map(repr, mix_sources(df).collect()))
    assert key(odd_docs) == key(odd_docs.repartition(5))
