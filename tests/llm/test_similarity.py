"""Near duplicates, repeated passages and fingerprints against brute force."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from receiptlens.llm import repeated_passages, simhash, spotsigs


def plain_simhash(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    rng = random.Random(3)
    for words in (0, 1, 2, 3, 4, 50):
        text = " ".join(rng.choice(["Ab", "ß", "cd", "É"]) for _ in range(words))
        assert simhash.simhash(text.encode()) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_link_at_the_distance_and_no_further(spark, distance):
    rng = random.Random(distance)
    prints = []
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(4):
            prints.append(value)
            third = rng.choice([range(21), range(21, 42), range(42, 64), range(64)])
            for bit in rng.sample(third, rng.randint(0, 4)):
                value ^= 1 << bit
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= distance:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    rows = [(i, simhash._signed(value)) for i, value in enumerate(prints)]
    found = simhash.group_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"), distance).collect()
    assert {row.doc_id: row.component_id for row in found} == {i: root(i) for i in range(len(prints))}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {row.component_id for row in found if row.fingerprint == 0} == {0}
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.component_id for row in found}
    assert simhash.near_duplicates(no_docs).count() == simhash.one_of_each_group(no_docs).count() == 0


def plain_removal(texts: dict[int, bytes], length: int) -> dict[int, tuple[int, bytes]]:
    seen = Counter(text[i : i + length] for text in texts.values() for i in range(len(text) - length + 1))
    found = {}
    for doc, text in texts.items():
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        found[doc] = (sum(i in gone and i - 1 not in gone for i in range(len(text))), bytes(b for i, b in enumerate(text) if i not in gone))
    return found


def test_repeated_passages_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 90))) for _ in range(12)]
    texts = {i: "".join(rng.choice(passages)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 5))) for i in range(60)}
    texts |= {60: "x" * 200, 61: "ab" * 30 + "q" + "ab" * 30, 62: texts[5], 63: ""}
    docs = spark.createDataFrame([*texts.items(), (64, None)], "doc_id long, text string").repartition(8)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # several shards, so that they must be merged
    try:
        found = repeated_passages.remove_repeated_passages(docs, length=30).collect()
    finally:
        spark.conf.unset(coalesce)
    expected = plain_removal({doc: text.encode() for doc, text in texts.items()} | {64: b""}, 30)
    assert {row.doc_id: (row.n_spans, bytes(row.kept)) for row in found} == expected
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in found)
    assert repeated_passages.remove_repeated_passages(odd_docs).count() == odd_docs.count()
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("slices", [1, 4])
def test_edits_take_the_next_document_in_id_order(odd_docs, no_docs, slices):
    texts = [row.text or "" for row in odd_docs.orderBy("doc_id").collect()]
    found = {row.doc_id: row for row in spotsigs.fingerprint_edits(odd_docs, slices=slices).collect()}
    assert len(found) == len(texts)
    for doc, text in enumerate(texts):
        cut, row = len(text) // 4, found[doc]
        edited = text[: len(text) - cut] + texts[(doc + 1) % len(texts)][:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert row.fingerprint == found[doc % 8].fingerprint
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1 or edited != text)
    assert spotsigs.fingerprint_edits(no_docs, slices=slices).count() == 0


def test_edited_prose_stays_nearer_than_other_prose(spark, data_dir):
    found = spotsigs.fingerprint_edits(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    long_enough = found.filter("n_chars > 400")
    assert long_enough.filter("near_edited > near_next").count() > 0.95 * long_enough.count()
