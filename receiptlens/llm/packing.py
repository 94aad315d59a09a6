"""Pack documents into fixed windows beside their lexical neighbours.

A document longer than the window fills whole windows by itself; what is left
of it, and every shorter document, is a remainder. Documents whose remainders
share their heaviest terms are brought into one shard, wherever the input has
them. There, BM25 over all token ids ranks the unused neighbours of a seed,
which fill the seed's window in that order. The last one is cut where the
window is full, and its rest seeds the next window. What remains of a shard is
laid out in sequences of power-of-two lengths, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from math import ceil
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.tables import id_and_bytes, map_rows, stored
from receiptlens.llm.token_ids import END_ID, ID_TYPE, word_encoder

WINDOW = 2048
SHARD_DOCUMENTS = 4000
SHARD_TOKENS = 4_000_000
# Heaviest terms of a document that decide where it goes.
ROUTE_TERMS = 8
K1, B = 1.2, 0.75
SEQUENCES_PER_TASK = 1 << 40

# (document, first id, number of ids)
Piece = tuple[int, int, int]


class Terms(NamedTuple):
    """How many remainders have each token id, how many remainders there are, and their mean length."""

    found_in: np.ndarray
    texts: int
    mean_length: float

    def weights(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weight of terms that occur so many times in texts of these lengths."""
        found_in = self.found_in[terms]
        rarity = np.log1p((self.texts - found_in + 0.5) / (found_in + 0.5))
        return rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths / self.mean_length))


def count_terms(texts: Iterator[np.ndarray]) -> np.ndarray:
    """How many of ``texts`` have each token id."""
    found_in = np.zeros(1 << 16, np.int64)
    for ids in texts:
        if len(ids):
            own = np.unique(ids)
            if own[-1] >= len(found_in):
                found_in = np.append(found_in, np.zeros(int(own[-1]) + 1 - len(found_in), np.int64))
            found_in[own] += 1
    return found_in


class NeighbourIndex:
    """BM25 postings over token ids; ranks documents of the shard for a seed."""

    def __init__(self, texts: list[np.ndarray], corpus: Terms):
        lengths = np.array([len(ids) for ids in texts], np.int64)
        owner = np.repeat(np.arange(len(texts), dtype=np.int64), lengths)
        pairs = np.sort(np.concatenate(texts).astype(np.int64) << 24 | owner)
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        times = np.diff(np.append(first, len(pairs)))
        self.docs = pairs[first] & 0xFFFFFF
        terms = pairs[first] >> 24
        self.weights = corpus.weights(terms, times, lengths[self.docs])
        self.starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
        self.ends = np.append(self.starts[1:], len(terms))
        found_in = self.ends - self.starts
        term = np.repeat(np.arange(len(found_in)), found_in)
        # A seed is queried by all its terms that another document has too.
        shared = np.flatnonzero(found_in[term] > 1)
        by_doc = shared[np.argsort(self.docs[shared], kind="stable")]
        self.query_terms = term[by_doc]
        self.query_starts = np.searchsorted(self.docs[by_doc], np.arange(len(texts) + 1))
        self.size = len(texts)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, the best first."""
        terms = self.query_terms[self.query_starts[seed] : self.query_starts[seed + 1]]
        if not len(terms):
            return terms
        places = [slice(*ends) for ends in zip(self.starts[terms].tolist(), self.ends[terms].tolist(), strict=True)]
        docs, weights = (np.concatenate([column[place] for place in places]) for column in (self.docs, self.weights))
        scores = np.bincount(docs, weights, self.size) * unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(texts: list[np.ndarray], window: int = WINDOW, corpus: Terms | None = None) -> Iterator[list[Piece]]:
    """The pieces of each sequence; every id of ``texts`` is in exactly one piece.

    ``corpus`` says how rare terms are; without it, ``texts`` are the corpus.
    """
    begins = np.zeros(len(texts), np.int64)
    for doc, ids in enumerate(texts):
        begins[doc] = len(ids) // window * window
        for start in range(0, begins[doc], window):
            yield [(doc, start, window)]
    sizes = np.array([len(ids) for ids in texts])
    unused = begins < sizes
    if not unused.any():
        return
    rests = [ids[begin:] for ids, begin in zip(texts, begins, strict=True)]
    if corpus is None:
        corpus = Terms(count_terms(rests), int(unused.sum()), float((sizes - begins)[unused].mean()))
    index = NeighbourIndex(rests, corpus)
    seed, room, pieces = 0, window, []
    while True:
        if not unused[seed]:
            left = np.flatnonzero(unused[seed:])
            if not len(left):
                left = np.flatnonzero(unused) - seed
            if not len(left):
                break
            seed += int(left[0])
        # The seed goes first, then its neighbours; with none left, the next seed goes on.
        near = index.neighbours(seed, unused)
        for doc in chain([seed], near[near != seed]):
            taken = min(room, int(sizes[doc] - begins[doc]))
            pieces.append((int(doc), int(begins[doc]), taken))
            begins[doc] += taken
            unused[doc] = begins[doc] < sizes[doc]
            room -= taken
            if not room:
                yield pieces
                seed, room, pieces = int(doc), window, []
                break
    length = window - room
    while length:
        # The largest power of two that is left becomes a sequence of its own.
        want = 1 << (length.bit_length() - 1)
        length -= want
        row = []
        while want:
            doc, start, taken = pieces.pop(0)
            if taken > want:
                pieces.insert(0, (doc, start + want, taken - want))
                taken = want
            row.append((doc, start, taken))
            want -= taken
        yield row


def count_in_all(encoded: DataFrame, terms_of: Callable[[bytes], np.ndarray]) -> np.ndarray:
    """In how many rows ``terms_of`` finds each token id; the tokenizer bounds the size of the result."""

    def count(rows: Iterator[dict]) -> Iterator[dict]:
        # All texts are encoded by now; the encoder's cached words would take the memory of later steps.
        word_encoder.cache_clear()
        found_in = count_terms(terms_of(row["ids"]) for row in rows)
        for term in np.flatnonzero(found_in).tolist():
            yield {"term": term, "texts": int(found_in[term])}

    counts = map_rows(encoded.select("ids"), count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    rows = counts.collect()
    found_in = np.zeros(max((row.term for row in rows), default=0) + 1, np.int64)
    for term, texts in rows:
        found_in[term] = texts
    return found_in


def count_corpus_terms(encoded: DataFrame, window: int) -> Terms:
    """``Terms`` of all remainders."""
    found_in = count_in_all(encoded, lambda ids: _remainder(ids, window))
    rest = F.col("size") % window
    texts, size = encoded.agg(F.count_if(rest > 0), F.coalesce(F.sum(rest), F.lit(0))).first()
    return Terms(found_in, texts, max(1.0, size / max(1, texts)))


def _remainder(ids: bytes, window: int) -> np.ndarray:
    found = np.frombuffer(ids, ID_TYPE)
    return found[len(found) // window * window :]


def beside_neighbours(encoded: DataFrame, corpus: Terms, window: int) -> DataFrame:
    """Rows in an order, and in partitions of about a shard, in which neighbours are close.

    The order is that of a document's heaviest shared terms, first those that
    are among the heaviest of most documents, so documents on one subject begin
    alike. Where many do, the terms that follow divide them, and in the end a
    hash of the row.
    """

    def heaviest(row_ids: bytes) -> np.ndarray:
        ids = _remainder(row_ids, window)
        terms, times = np.unique(ids, return_counts=True)
        shared = corpus.found_in[terms] > 1
        terms, times = terms[shared], times[shared]
        return terms[np.argsort(-corpus.weights(terms, times, len(ids)), kind="stable")[:ROUTE_TERMS]]

    ranks = np.zeros(len(corpus.found_in), np.int64)
    by_use = np.argsort(-count_in_all(encoded, heaviest), kind="stable")
    ranks[by_use] = np.arange(len(by_use))

    def route(rows: Iterator[dict]) -> Iterator[dict]:
        for number, row in enumerate(rows):
            salt = crc32(f"{row['doc_id']} {number}".encode())
            yield row | {"route": np.sort(ranks[heaviest(row["ids"])]).astype(">u4").tobytes(), "salt": salt}

    texts, size = encoded.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # A quarter more than needed, as partitions differ in size.
    shards = max(1, ceil(1.25 * max(texts / SHARD_DOCUMENTS, size / SHARD_TOKENS)))
    routed = map_rows(encoded, route, "doc_id long, size long, ids binary, route binary, salt long")
    return routed.repartitionByRange(shards, "route", "salt").sortWithinPartitions("route", "salt").select("doc_id", "ids")


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence) and, with ``with_ids``, ``ids`` as little-endian
    unsigned 32-bit integers. ``window`` is a power of two. A null or empty
    text has only ``end_id``; repeated rows are packed each on its own.
    """

    def encode(rows: Iterator[dict]) -> Iterator[dict]:
        encoder = word_encoder(tokenizer)
        for row in rows:
            ids = encoder.encode(row["text"], end_id)
            yield {"doc_id": row["doc_id"], "size": len(ids), "ids": ids.tobytes()}

    def pieces(rows: Iterator[dict]) -> Iterator[dict]:
        word_encoder.cache_clear()
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        for doc_ids, texts in shards(rows):
            for parts in pack_shard(texts, window, corpus):
                offset = 0
                for doc, start, length in parts:
                    ids = texts[doc][start : start + length]
                    yield {
                        "doc_id": doc_ids[doc],
                        "start": start,
                        "length": length,
                        "ids_crc32": crc32(ids),
                        "doc_tokens": len(texts[doc]),
                        "sequence_id": sequence,
                        "offset": offset,
                        "ids": ids.tobytes() if with_ids else None,
                    }
                    offset += length
                sequence += 1

    def shards(rows: Iterator[dict]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        size = 0
        for row in rows:
            doc_ids.append(row["doc_id"])
            texts.append(np.frombuffer(row["ids"], ID_TYPE))
            size += len(texts[-1])
            if len(texts) >= SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
        if texts:
            yield doc_ids, texts

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    encoded = stored(map_rows(id_and_bytes(docs), encode, "doc_id long, size long, ids binary"), "token-ids")
    corpus = count_corpus_terms(encoded, window)
    packed = map_rows(beside_neighbours(encoded, corpus, window), pieces, schema)
    return packed if with_ids else packed.drop("ids")
