from pyspark.sql import functions as F

from starweave.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from starweave.llm.names import unused
from starweave.llm.packing import pack_documents
from starweave.llm.simhash import drop_near_copies
from starweave.llm.token_counts import tokenizer_file

# Columns named like those that operators use on the way.
NAMES = ["keep_rows", "_leader", "_leader_print", "_print", "_text", "fingerprint"]


def docs(spark, ids):
    texts = ["red apples fall", "blue boats sail", "red apples fall", "old clocks tick"]
    table = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    return table.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES})


def test_unused_name():
    assert unused(["a", "TEXT", "text_"], "text") == "text__"


def test_input_columns_keep_their_values(spark):
    for ids in ([1, 2, 3, 4], [1, 1, 1, 4]):
        table = docs(spark, ids)
        marked = mark_exact_copies(table)
        assert set(NAMES) <= set(marked.columns) and marked.count() == 4
        for left in (drop_exact_copies(table), drop_near_copies(table)):
            assert left.columns == table.columns and left.count() == 3
            assert all(r[name] == f"{name}{r['doc_id']}" for r in left.collect() for name in NAMES)
        pieces = pack_documents(table, tokenizer_file("word_bpe_49k.json"), 2).collect()
        assert len(pieces) == 4 and all(r[name] == f"{name}{r['doc_id']}" for r in pieces for name in NAMES)
