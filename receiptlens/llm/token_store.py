"""Store a corpus as token ids in wavelet-matrix shards, and read it back.

Documents are range-partitioned by id, so the shards hold them in ascending
order. A shard is one self-contained wavelet-matrix image with the documents'
ids and lengths beside it. Spark's Parquet writer stores the images, so any
store that Spark can write to will do, and a lost executor leaves no half file.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.llm.tables import id_and_bytes, map_rows
from receiptlens.llm.token_ids import END_ID, ID_TYPE, word_encoder
from receiptlens.llm.wavelet import WaveletMatrix, pack

SHARD_TOKENS = 2_000_000
SHARD_SCHEMA = "first_doc long, shard int, doc_ids array<long>, lengths array<long>, n_tokens long, image binary"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every text, ``end_id`` after each, as shards below ``path``.

    A null text is empty and stores only ``end_id``. Rows without an id come
    first; repeated ids are all stored, ordered by text. A document is never
    divided, so a very long one makes a large shard of its own.
    """

    def shards(rows: Iterator[dict]) -> Iterator[dict]:
        encoder = word_encoder(tokenizer)
        doc_ids: list[int] = []
        held: list[np.ndarray] = []
        size = number = 0

        def shard() -> dict:
            return {
                "first_doc": doc_ids[0],
                "shard": number,
                "doc_ids": doc_ids,
                "lengths": [len(ids) for ids in held],
                "n_tokens": size,
                "image": pack(np.concatenate(held)),
            }

        for row in rows:
            doc_ids.append(row["doc_id"])
            held.append(encoder.encode(row["text"], end_id))
            size += len(held[-1])
            if size >= shard_tokens:
                yield shard()
                doc_ids, held, size, number = [], [], 0, number + 1
        if held:
            yield shard()

    ordered = id_and_bytes(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_rows(ordered, shards, SHARD_SCHEMA, batch=1).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids binary)`` of every stored document.

    ``start`` counts the ids of all documents before it; only one row for each
    shard takes part in that running total. Without ``with_ids`` the ids
    themselves are left out, for checks and statistics.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(
        F.col("first_doc").alias("_first"),
        F.col("shard").alias("_shard"),
        F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("_start"),
    )

    def documents(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            ids = WaveletMatrix(row["image"]).decode().astype(ID_TYPE, copy=False)
            at = 0
            for doc_id, length in zip(row["doc_ids"], row["lengths"], strict=True):
                own = ids[at : at + length].tobytes()
                found = {"first_doc": row["first_doc"], "shard": row["shard"], "doc_id": doc_id, "at": at, "n_tokens": length}
                yield found | {"ids_crc32": crc32(own), "ids": own if with_ids else None}
                at += length

    schema = "first_doc long, shard int, doc_id long, at long, n_tokens long, ids_crc32 long, ids binary"
    found = map_rows(shards.drop("n_tokens"), documents, schema)
    joined = found.join(starts, F.col("first_doc").eqNullSafe(F.col("_first")) & (F.col("shard") == F.col("_shard")))
    columns = ["doc_id", (F.col("_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"]
    return joined.select(*columns, *(["ids"] if with_ids else []))
