import numpy as np
import pytest
from tokenizers import Tokenizer

from starweave.llm.packing import WordEncoder, pack_documents, place
from starweave.llm.token_counts import TokenCounter, count_tokens, tokenizer_file
from tests.llm.conftest import ODD_TEXTS

TEXTS = [t or "" for t in ODD_TEXTS]


@pytest.mark.parametrize("chunk", [1, 3, 7, 100])
def test_chunk_maps_compose_to_the_tokenizers_count(chunk):
    path = tokenizer_file("byte_bpe_50k.json")
    counter, library = TokenCounter(path), Tokenizer.from_file(path)
    for text in TEXTS[:13]:
        maps = [counter.chunk_map(text[i:i + chunk]) for i in range(0, len(text), chunk)]
        total = sum(m[0] for m in maps) + counter.count("".join(m[1] for m in maps))
        assert total == len(library.encode(text, add_special_tokens=False).ids), repr(text[:40])


def test_counts_long_texts_in_chunks(odd_docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    sizes = sorted((len(t.encode()), len(library.encode(t, add_special_tokens=False).ids))
                   for t in ((r["text"] or "") for r in odd_docs.collect()))
    got = count_tokens(odd_docs, path, chunk_chars=1000)
    assert got.columns == ["doc_id", "source", "kept", "n_bytes", "n_tokens", "over_limit"]
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in got.collect()) == sizes
    assert count_tokens(no_docs, path).count() == 0


def test_word_ids_are_the_tokenizers():
    path = tokenizer_file("word_bpe_49k.json")
    encoder, library = WordEncoder(path), Tokenizer.from_file(path)
    for text in TEXTS:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_placement_fills_the_fewest_sequences():
    lengths = [900, 5, 300, 300, 300, 1000, 777, 1, 1, 416]
    pieces = place(lengths, 1000)
    assert {p[3] for p in pieces} == set(range(4))
    for doc, n in enumerate(lengths):
        own = sorted(p for p in pieces if p[0] == doc)
        assert sum(p[2] for p in own) == n and [p[1] for p in own] == [sum(q[2] for q in own[:i]) for i in range(len(own))]


def test_packs_every_token_once(odd_docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = pack_documents(odd_docs, path, 2, max_tokens=64).toPandas()
    library = Tokenizer.from_file(path)
    total = sum(len(library.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect())
    assert pieces["length"].sum() == total and (pieces["ids"].map(len) == 4 * pieces["length"]).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 64
    assert pack_documents(no_docs, path, 2).count() == 0
