"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle balls.

Two fingerprints that differ in at most three bits have a value between them
that one reaches by flipping at most one bit and the other by at most two. So
every fingerprint emits the values around it, and those that meet are linked.
A full two-bit ball has 2,081 values. Two steps keep the work small:

1. A cheap filter: with a third of the bits masked out, some choice of the
   third leaves at most two differing bits, so one-bit balls meet (131 values
   of at least 42 bits for each fingerprint). Fingerprints that meet nobody
   are done.
2. The rest emit one-bit balls, and two-bit flips within either half of the
   fingerprint: of three differing bits, two share a half. All that is emitted
   around one value lies within the distance by construction, which verifies
   the collisions of step 1, and a group holds at most 1,057 fingerprints.
   Members link to the group's first one, never to each other in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.llm.tables import id_and_bytes, map_rows, stored
from receiptlens.operators.components import connected_components

HASH_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOT = (np.arange(8) * 256).astype(np.uint16)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, ASCII letters lower-cased.

    A text of fewer words has one shingle, the whole sequence; none gives zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, size: at + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    shingles = map(joined.__getitem__, map(slice, starts, ends[shingle_words - 1 :] or ends[-1:]))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    slots = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT
    seen = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256)
    bits = (2 * (seen @ _BYTE_BITS) > count).astype(np.uint8)
    return int(np.packbits(bits.ravel(), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint long)`` for every row."""

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {"doc_id": row["doc_id"], "fingerprint": simhash(row["text"], shingle_words)}

    return map_rows(id_and_bytes(docs), run, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _flips(column: Column, masks: list[int]) -> Column:
    return F.array(*(column.bitwiseXOR(F.lit(_signed(mask)).cast("long")) for mask in masks))


def _may_have_partner(prints: DataFrame) -> DataFrame:
    """The fingerprints that meet another one with a third of the bits masked out."""
    thirds = [range(0, 21), range(21, 42), range(42, 64)]
    keys = []
    for third in thirds:
        rest = F.col("fingerprint").bitwiseAND(F.lit(_signed(~sum(1 << i for i in third) & (2**64 - 1))).cast("long"))
        keys.append(_flips(rest, [0, *(1 << i for i in range(64) if i not in third)]))
    met = prints.select("fingerprint", "first_id", F.explode(F.concat(*keys)).alias("key")).withColumn(
        "members", F.count(F.lit(1)).over(Window.partitionBy("key"))
    )
    return met.filter("members > 1").select("fingerprint", "first_id").distinct()


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(node, key)``: each fingerprint's first id and the first id of a group it belongs to."""
    one = [1 << i for i in range(64)]
    two = [a | b for half in (one[:32], one[32:]) for a, b in combinations(half, 2)]
    near, far = {0: ([0], []), 1: ([0], one), 2: ([0, *one], []), 3: ([0, *one], two)}[max_distance]
    value = F.col("fingerprint")
    emitted = prints.select("first_id", F.explode(_flips(value, near)).alias("value"), F.lit(True).alias("near"))
    if far:
        emitted = emitted.union(prints.select("first_id", F.explode(_flips(value, far)), F.lit(False)))
    head = F.min(F.when(F.col("near"), F.col("first_id"))).over(Window.partitionBy("value"))
    return emitted.select(F.col("first_id").alias("node"), head.alias("key")).filter("node != key").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits (0 to 3) are
    linked; ``component_id`` is the least ``doc_id`` reachable over links. Null
    and empty texts have fingerprint zero and link like any other. Repeated
    rows each give a row. A row without ``doc_id`` gets the component of its
    fingerprint but links no others. Other columns are ignored.
    """
    return group_fingerprints(stored(fingerprints(docs, shingle_words), "simhash-fingerprints"), max_distance)


def group_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` with the least ``doc_id`` reachable over links as ``component_id``."""
    if max_distance not in range(4):
        raise ValueError("max_distance must be 0 to 3")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    known = groups.filter("first_id is not null")
    links = stored(_links(stored(_may_have_partner(known), "simhash-candidates"), max_distance), "simhash-links")
    heads = links.select(F.col("key").alias("node"), "key").union(links)
    labels = connected_components(heads.select("node"), heads)
    components = groups.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("label", "first_id").alias("component_id")
    )
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id.

    Rows that repeat an id and its text stay once; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    surplus = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
