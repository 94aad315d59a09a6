"""Remove every passage of a given length that occurs more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else, in the same document or another.

1. Copies. Equal texts are compared once; of a text that occurs twice nothing
   stays if it has the length.
2. Anchors. Of all substrings of a third of the length inside a window, the
   one with the least hash is the window's anchor. Equal windows have equal
   anchors, so a window whose anchor occurs once in the corpus cannot repeat.
   About one position in 130 is an anchor; only their hashes are compared.
3. Shards. Windows with a repeated anchor are gathered, some two million bytes
   a shard. The shard's suffix array and common prefixes tell which of its
   windows repeat within it.
4. Merging. Each shard sends the sorted hashes of its distinct windows, cut
   into ranges, so all shards' hashes of a range meet in one small task. What
   several shards have is found there by binary search, and each shard gets
   back one bit for each hash.

A passage that very many documents share costs each shard one hash for each of
its windows, however often it occurs, so no task grows with a group of copies.
Texts travel only if they have something to compare or to cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from receiptlens.llm.suffix_arrays import common_prefixes, suffix_array
from receiptlens.llm.tables import keeps_columns, map_rows, stored

LENGTH = 400
PIECE_BYTES = 1_000_000
SHARD_BYTES = 1_900_000
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each substring of ``length`` bytes, by start."""
    if len(text) < length:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(21, int(len(text)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[text] * up[: len(text)], dtype=np.uint64)])
    found = (sums[length:] - sums[:-length]) * down[: len(text) - length + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the anchors of all windows; positions that tie are all anchors."""
    part = length // 3
    hashes = window_hashes(text, part)
    span = length - part + 1
    if len(hashes) < span:
        return hashes[:0]
    least = _sliding(hashes, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    return hashes[_sliding(np.concatenate([edge, least, edge]), span, np.maximum) == hashes]


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that share no window and miss none."""
    whole = np.frombuffer(text, np.uint8)
    for start in range(0, max(0, len(whole) - length + 1), PIECE_BYTES):
        yield start, whole[start : start + PIECE_BYTES + length - 1]


def _runs(flags: np.ndarray) -> np.ndarray:
    """``[start, stop)`` of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))
    return np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)], axis=1)


def _gather(found: DataFrame, length: int) -> DataFrame:
    """Shards of the windows whose anchors repeat, from ``(text_hash, text, repeated)``."""

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 32
        texts: list[np.ndarray] = []
        places: list[dict] = []
        size = 0

        def shard() -> dict:
            return {"shard": number, "text": np.concatenate(texts).tobytes(), "places": places}

        for row in rows:
            repeated = np.sort(np.array(row["repeated"], np.int64).view(np.uint64))
            for start, text in _pieces(row["text"], length):
                hashes = window_hashes(text, length // 3)
                at = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
                known = np.concatenate([[0], np.cumsum(repeated[at] == hashes)])
                span = length - length // 3 + 1
                for first, stop in _runs(known[span:] > known[:-span]).tolist():
                    own = text[first : stop + length - 1]
                    if size and size + len(own) > SHARD_BYTES:
                        yield shard()
                        texts, places, size, number = [], [], 0, number + 1
                    texts.append(own)
                    places.append({"text_hash": row["text_hash"], "start": start + first, "windows": stop - first})
                    size += len(own)
        if texts:
            yield shard()

    schema = "shard long, text binary, places array<struct<text_hash: long, start: long, windows: long>>"
    return map_rows(found, run, schema, batch=1)


def _whole_windows(places: list[dict], length: int) -> np.ndarray:
    """Which positions of a shard's text begin a window that lies in one place."""
    return np.concatenate([np.arange(p["windows"] + length - 1) < p["windows"] for p in places])


def _repeats_within(text: np.ndarray, whole: np.ndarray, length: int) -> np.ndarray:
    """Which whole windows occur again in the same shard."""
    order = suffix_array(text)
    alike = common_prefixes(text, order, length)[order] >= length
    group = np.cumsum(~alike) - alike[:1].sum()
    counts = np.bincount(group, whole[order])
    repeats = np.zeros(len(text), bool)
    repeats[order] = counts[group] > 1
    return repeats & whole


def _packed(keys: np.ndarray) -> bytes:
    """Sorted hashes as steps, their bytes by weight: the high ones are zeros, which compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _sort_shards(shards: DataFrame, length: int, ranges: int) -> DataFrame:
    """For each shard its sorted window hashes by range and, in a negative range, its own repeats."""

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            text = np.frombuffer(row["text"], np.uint8)
            whole = _whole_windows(row["places"], length)
            own = np.packbits(_repeats_within(text, whole, length)).tobytes()
            yield {"shard": row["shard"], "range": -1 - row["shard"] % ranges, "data": own}
            keys = np.unique(window_hashes(text, length)[whole[: len(text) - length + 1]])
            place = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            ends = np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64))
            for number in np.flatnonzero(np.diff(ends)).tolist():
                yield {"shard": row["shard"], "range": number, "data": _packed(keys[ends[number] : ends[number + 1]])}

    return map_rows(shards.select("shard", "text", "places"), run, "shard long, range int, data binary", batch=64)


def _merge(sent: DataFrame) -> DataFrame:
    """For each shard and range one bit for each hash: whether another shard has it."""

    def run(group):
        if group["range"].iloc[0] < 0:
            return group.assign(hashes=0)
        runs = [_unpacked(data) for data in group["data"]]
        every = np.sort(np.concatenate(runs))
        shared = np.append(every[1:][every[1:] == every[:-1]], np.uint64(2**64 - 1))
        bits = [np.packbits(shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)] == keys).tobytes() for keys in runs]
        return group[["shard", "range"]].assign(data=bits, hashes=[len(keys) for keys in runs])

    return sent.groupBy("range").applyInPandas(run, "shard long, range int, data binary, hashes int")


def _spans(shards: DataFrame, answers: DataFrame, length: int) -> DataFrame:
    """``(text_hash, start, stop)`` of repeated runs, from each shard's own and merged repeats."""

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            text = np.frombuffer(row["text"], np.uint8)
            whole = _whole_windows(row["places"], length)
            own, *answered = sorted(row["answers"], key=lambda answer: answer["range"])
            repeats = np.unpackbits(np.frombuffer(own["data"], np.uint8), count=len(text)).view(bool)
            hashes = window_hashes(text, length)
            keys = np.unique(hashes[whole[: len(hashes)]])
            bits = [np.unpackbits(np.frombuffer(a["data"], np.uint8), count=a["hashes"]) for a in answered]
            shared = keys[np.concatenate(bits).view(bool)]
            if len(shared):
                at = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
                repeats[: len(hashes)] |= shared[at] == hashes
            repeats &= whole
            at = 0
            for place in row["places"]:
                for first, last in _runs(repeats[at : at + place["windows"]]).tolist():
                    yield {"text_hash": place["text_hash"], "start": place["start"] + first, "stop": place["start"] + last + length - 1}
                at += place["windows"] + length - 1

    gathered = answers.groupBy("shard").agg(F.collect_list(F.struct("range", "data", "hashes")).alias("answers"))
    return map_rows(shards.join(gathered, "shard"), run, "text_hash long, start long, stop long")


def _may_be_among(docs: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts ``docs`` by ``_text_hash``: those that may be among ``hashes``, and those that are not.

    One bit for each of 2**26 remainders, 8 MB at most, is sent to all tasks.
    It only saves the join after it from moving texts that have no partner.
    """

    def place(column: str) -> Column:
        return F.pmod(F.col(column), F.lit(1 << 26))

    bits = hashes.groupBy(F.bitmap_bucket_number(place("text_hash")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("text_hash"))).alias("_bits")
    )
    bits = stored(bits, "passage-texts")
    at = F.bitmap_bit_position(place("_text_hash"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0, F.lit(False))
    marked = docs.withColumn("_bucket", F.bitmap_bucket_number(place("_text_hash"))).join(F.broadcast(bits), "_bucket", "left")
    return marked.filter(known).select(docs.columns), marked.filter(~known).select(docs.columns)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(text_hash, spans)``: the byte ranges to remove from texts with that ``xxhash64``, where there are any."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text_hash"), F.col("text").cast("binary").alias("text"))
    texts = texts.filter(F.octet_length("text") >= length)

    def anchored(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            found = np.concatenate([anchors(text, length) for _, text in _pieces(row["text"], length)])
            found, times = np.unique(found.view(np.int64), return_counts=True)
            size = len(row["text"])
            yield {"doc_id": row["doc_id"], "text_hash": row["_text_hash"], "size": size, "once": found[times == 1].tolist(), "more": found[times > 1].tolist()}

    schema = "doc_id long, text_hash long, size long, once array<long>, more array<long>"
    every = stored(map_rows(texts, anchored, schema), "passage-anchors")
    copies = stored(
        every.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"), F.max("size").alias("size")),
        "passage-copies",
    )
    # An anchor matters if two different texts have it, or one text more than once.
    single = every.select("text_hash", F.explode("once").alias("anchor"))
    again = (
        single.union(every.select("text_hash", F.explode("more")))
        .groupBy("anchor")
        .agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("most"))
        .filter("least != most")
        .select("anchor")
    )
    repeated = single.join(again, "anchor").union(every.select(F.explode("more"), "text_hash"))
    repeated = stored(repeated.groupBy("text_hash").agg(F.collect_set("anchor").alias("repeated")), "passage-repeated")
    chosen = repeated.join(copies.select("text_hash", F.col("doc_id").alias("_doc")), "text_hash")
    compared = (
        _may_be_among(texts, repeated)[0]
        .join(chosen, (F.col("_text_hash") == F.col("text_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
        .select("text_hash", "text", "repeated")
    )
    shards = stored(_gather(compared, length), "passage-shards")
    answers = _merge(_sort_shards(shards, length, max(1, shards.count())))
    whole = copies.filter("copies > 1").select("text_hash", F.lit(0).cast("long").alias("start"), F.col("size").alias("stop"))
    return _spans(shards, answers, length).union(whole).groupBy("text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


@keeps_columns
def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` plus ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay).

    Every row stays, whatever is left of its text; a null text is empty. All
    copies of a passage go, so of two equal rows of ``length`` bytes or more
    nothing stays. Columns of ``docs`` with a result's name are replaced.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept"]
    spans = stored(repeated_spans(docs, length), "passage-spans")
    own = [column for column in docs.columns if column not in results]
    hashed = docs.select(*own, F.xxhash64("text").alias("_text_hash"))
    cut_texts, whole_texts = _may_be_among(hashed, spans)
    joined = cut_texts.join(spans.withColumnsRenamed({"text_hash": "_text_hash", "spans": "_spans"}), "_text_hash", "left")
    joined = joined.select(*own, "_spans").unionByName(whole_texts.select(*own), allowMissingColumns=True)
    joined = joined.withColumn("_bytes", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    schema = StructType(
        [docs.schema[column] for column in own]
        + [StructField(name, BinaryType() if name == "kept" else LongType()) for name in results]
    )
    arrow = to_arrow_schema(schema)

    def cut(text: bytes, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
        if not spans:
            return len(text), 0, 0, text
        edges = np.zeros(len(text) + 1, np.int32)
        np.add.at(edges, [span["start"] for span in spans], 1)
        np.add.at(edges, [span["stop"] for span in spans], -1)
        gone = np.cumsum(edges[:-1]) > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        return len(text), len(text) - len(kept), len(_runs(gone)), kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                rows = zip(batch["_bytes"].to_pylist(), batch["_spans"].to_pylist(), strict=True)
                made = zip(*(cut(*row) for row in rows), strict=True)
                columns = [batch[column].cast(arrow.field(column).type) for column in own]
                columns += [pa.array(list(values), arrow.field(name).type) for name, values in zip(results, made, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return joined.mapInArrow(run, schema)
