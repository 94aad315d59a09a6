"""Token ids, their files, and packed sequences: exact round trips."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from receiptlens.llm import packing, token_store, wavelet
from receiptlens.llm.token_ids import WordEncoder


def encoded(tokenizer: str, text: str | None) -> np.ndarray:
    ids = Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4")


def test_words_encode_as_whole_texts_do(spark, tokenizer, data_dir):
    encoder = WordEncoder(tokenizer)
    texts = [row.text for row in spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(150).collect() if row.text]
    odd = ["don't I'LL 'S", "İstanbul ΟΔΟΣ", "éx ẞ", "<|endoftext|> a<|startoftext|>b", "a\x1cb\x85c d", "12 345,6 .. a.,b"]
    for text in texts + odd:
        assert encoder.encode(text.encode()).tolist() == encoded(tokenizer, text).tolist()


@pytest.mark.parametrize(("size", "most"), [(0, 1), (1, 1), (7, 2), (3000, 5), (5000, 49_000), (600, 2**20)])
def test_wavelet_matrix_answers_as_the_sequence_does(size, most):
    ids = np.random.default_rng(size).integers(0, most, size)
    matrix = wavelet.WaveletMatrix(wavelet.pack(ids))
    assert matrix.decode().tolist() == ids.tolist()
    for place in range(0, size, 97):
        token = int(ids[place])
        assert matrix.access(place) == token
        assert matrix.count(token, 3, place) == int((ids[3:place] == token).sum())
        assert matrix.find(token, matrix.count(token, 0, place)) == place
    assert matrix.find(most + 1) == -1


def test_stored_tokens_come_back(spark, odd_docs, no_docs, tokenizer, scratch):
    token_store.write_tokens(odd_docs, f"{scratch}/odd", tokenizer, shard_tokens=30)
    found = sorted(token_store.read_tokens(spark, f"{scratch}/odd").collect())
    start = 0
    for row, doc in zip(found, odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = encoded(tokenizer, doc.text).tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(ids) // 4, crc32(ids))
        assert bytes(row.ids) == ids
        start += row.n_tokens
    token_store.write_tokens(no_docs, f"{scratch}/none", tokenizer)
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


def test_packed_pieces_hold_every_id_once(spark, odd_docs, no_docs, tokenizer, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.selectExpr("doc_id + 1000000", "text"))
    texts = {row.doc_id: encoded(tokenizer, row.text) for row in docs.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, tokenizer, window=256).collect():
        ids = texts[row.doc_id][row.start : row.start + row.length].tobytes()
        assert (bytes(row.ids), row.ids_crc32, row.doc_tokens) == (ids, crc32(ids), len(texts[row.doc_id]))
        by_doc[row.doc_id].append((row.start, row.length))
        by_sequence[row.sequence_id].append((row.offset, row.length))

    def length_without_gaps(pieces: list[tuple[int, int]]) -> int:
        end = 0
        for start, length in sorted(pieces):
            assert start == end and length > 0
            end += length
        return end

    assert {doc: length_without_gaps(pieces) for doc, pieces in by_doc.items()} == {doc: len(ids) for doc, ids in texts.items()}
    lengths = [length_without_gaps(pieces) for pieces in by_sequence.values()]
    assert all(length <= 256 and length & (length - 1) == 0 for length in lengths)
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_a_window_takes_the_most_similar_text():
    rng = np.random.default_rng(1)
    texts = [rng.integers(1000 * topic, 1000 * topic + 60, 100) for topic in (1, 2, 3, 1, 2, 3)]
    first = next(packing.pack_shard(texts, window=128))
    assert [doc for doc, _, _ in first] == [0, 3]


def test_similar_texts_meet_from_all_over_the_table(spark, tokenizer, monkeypatch):
    # Made-up words; texts on one subject are 40 rows apart, as many as a shard holds.
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 40)
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abdegiklmnoprstu"), 6)) for _ in range(40 * 12)]
    texts = [" ".join(draw.choice(words[doc % 40 * 12 :][:12], 40)) + " and so on" for doc in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    subjects = defaultdict(list)
    for row in packing.pack_documents(docs, tokenizer, window=512).orderBy("sequence_id", "offset").collect():
        subjects[row.sequence_id].append(row.doc_id % 40)
    pairs = [one == other for own in subjects.values() for one, other in zip(own, own[1:], strict=False)]
    assert sum(pairs) > 0.5 * len(pairs)


def test_a_seed_is_queried_by_all_its_terms():
    # The first text shares one term with each of 20 others, and 30 with the last.
    texts = [np.arange(50), *(np.array([term, 1000 + term]) for term in range(20)), np.arange(20, 50)]
    index = packing.NeighbourIndex(texts, packing.Terms(packing.count_terms(texts), len(texts), 10.0))
    near = index.neighbours(0, np.ones(len(texts), bool))
    assert sorted(near.tolist()) == list(range(len(texts)))
