"""SpotSigs fingerprints: what follows the common words of a text.

Every common word, and the start of every line, is a spot; the spot and the
two content words after it form a signature. Boilerplate lists have few common
words and weigh little, while running prose has a signature every few words.
A fingerprint is the text's signature set, so likeness is the Jaccard index of
two fingerprints and needs no texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.tables import map_rows

# Articles, pronouns, prepositions and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = frozenset(
    """a an and are as at be by for from in is it of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans des du en est et la le les ne par pas pour que qui sur un une
    con de del el los las no para por se su y""".encode().split()
)
LINE = b"\n"
CHAIN_WORDS = 2
# ASCII punctuation separates words; a line's end stays as a spot of its own.
_PLAIN = bytes(
    ord(" ") if not chr(code).isalnum() and code < 128 and code != ord("\n") else code for code in range(256)
)
TYPE = np.dtype(">u4")


def signatures(text: str) -> np.ndarray:
    """The sorted, distinct 32-bit signatures of a text."""
    from xxhash import xxh32_intdigest

    words = (LINE + text.encode().lower().translate(_PLAIN)).replace(LINE, b" \n ").split(b" ")
    content: list[bytes] = []
    spots: list[tuple[bytes, int]] = []
    for word in words:
        if word in COMMON_WORDS or word == LINE:
            spots.append((word, len(content)))
        elif word:
            content.append(word)
    found = {
        xxh32_intdigest(b" ".join((word, *content[at : at + CHAIN_WORDS])))
        for word, at in spots
        if at < len(content)
    }
    return np.unique(np.fromiter(found, TYPE, len(found)))


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard index of two signature sets; two empty sets are alike."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared / (len(one) + len(other) - shared)


def in_id_order(docs: DataFrame, slices: int) -> DataFrame:
    """``(slice, extra, doc_id, text)``: ids in ranges, each followed by its successor.

    The first document of a range is also added to the range before it (that
    of the first range to the last), marked ``extra``, so every task sees the
    successor of each of its documents. Rows without an id come first; rows
    that share an id are ordered by text.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"),
    )
    shares = [i / slices for i in range(1, slices)] or [0.5]
    least, inner = keyed.agg(F.min("key"), F.percentile_approx("key", shares, 100 * slices)).first()
    starts = F.lit(sorted({least, *(inner or [])}) if least is not None else [0])
    own = F.size(F.filter(starts, lambda start: start <= F.col("key"))) - 1
    place = F.array_position(starts, F.col("key"))
    before = F.when(place > 0, F.pmod(place - 2, F.size(starts)).cast("int"))
    places = F.array(F.struct(own.alias("slice"), F.lit(False).alias("extra")), F.struct(before.alias("slice"), F.lit(True).alias("extra")))
    return (
        keyed.withColumn("place", F.explode(places))
        .filter("place.slice is not null")
        .select("place.slice", "place.extra", "doc_id", "key", "text")
        .repartition(slices, "slice")
        .sortWithinPartitions("slice", "extra", "key", "text")
        .drop("key")
    )


def fingerprint_edits(docs: DataFrame, edited_share: int = 4, slices: int | None = None) -> DataFrame:
    """Fingerprint every text, and the text with its end replaced by the next document's beginning.

    The last ``n_chars // edited_share`` characters give way to as many of the
    next document by id, or all it has; the first follows the last. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (hexadecimal signature sets), ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document.
    A null text is empty; empty texts have an empty fingerprint. Every row,
    repeated or not, gives one.
    """
    slices = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(row: dict, own: np.ndarray, following: dict, following_own: np.ndarray) -> dict:
        text = row["text"]
        cut = len(text) // edited_share
        edited = text[: len(text) - cut] + following["text"][:cut]
        edited_own = own if edited == text else signatures(edited)
        return {
            "doc_id": row["doc_id"],
            "n_chars": len(text),
            "edited_sha256": sha256(edited.encode()).hexdigest(),
            "fingerprint": own.tobytes().hex(),
            "edited_fingerprint": edited_own.tobytes().hex(),
            "near_edited": likeness(own, edited_own),
            "near_next": likeness(own, following_own),
        }

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        held = None
        for row in rows:
            own = signatures(row["text"])
            if held and held[0]["slice"] == row["slice"]:
                yield compare(*held, row, own)
            held = None if row["extra"] else (row, own)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_rows(in_id_order(docs, slices), run, schema)
