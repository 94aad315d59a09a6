"""Mix sources to target weights, down to the word.

Every document gets a hash-random key. Within its source the documents are
ordered by that key, a running total of their words is built in two levels
(slices of the key range, then within each slice), and the source is cut where
the total meets its budget. A source whose budget exceeds its size is taken in
whole epochs first. The hot source spreads over as many slices as any other
rows, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.llm.tables import WORD_PATTERN, keeps_columns, stored

SLICE_DOCUMENTS = 10_000
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources take ``weights`` in code-point order, null last, repeating. They
    share ``total_share`` of all words by weight; a target stops at
    ``max_epochs`` times its source's size and the others share the excess.
    Filling sources in the order in which they reach their limits gives the
    level at which the rest settles, without iterating.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn(
        "weight", F.element_at(F.lit([float(w) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    # The first source in that order that its level does not fill gives the level of all after it.
    reach = F.col("cap") / F.col("weight")
    leveled = weighed.withColumn("level", level)
    settled = F.min(F.when(F.col("level") < reach, F.struct(reach, "source", "level"))).over(everything)["level"]
    return leveled.select("source", "source_size", F.least("cap", settled * F.col("weight")).alias("target"))


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, max_epochs: float = 2.0, seed: int = SEED
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row.

    ``size`` is the text's word count (null: 0) and ``taken`` the words that
    the mix takes, repeats included; at most one document of a source is cut.
    The same rows give the same mix. A null source is a source of its own;
    repeated rows each count. Ties of the key are broken by id and size, and
    rows equal in those are interchangeable.
    """
    sized = stored(
        docs.select(
            F.col("doc_id"),
            F.col("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing-sizes",
    )
    slices = max(1, -(-sized.count() // SLICE_DOCUMENTS))
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    keyed = sized.withColumn("key", key).withColumn(
        "slice", (F.shiftrightunsigned("key", 32) * F.lit(slices) / F.lit(float(2**32))).cast("long")
    )
    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    starts = totals.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(in_source), F.lit(0)))
    targets = source_targets(totals.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, total_share, max_epochs)
    budgets = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of_source"), F.col("slice").alias("of_slice"), "slice_start", "source_size", "target"
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("before", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("slice_start") - F.col("before")
    return placed.join(
        budgets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice"))
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long").alias("taken"),
    )


@keeps_columns
def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: one row for each whole or cut repeat.

    A cut document ends after the last word taken. Documents without words
    carry no weight in a mix and stay once. Of rows that repeat an id, each is
    taken as often as the first of them.
    """
    taken = mix(docs, **options).groupBy("doc_id").agg(F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    joined = docs.join(taken.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    whole = F.when(F.col("_size") > 0, F.floor(F.col("_taken") / F.col("_size"))).otherwise(1)
    rest = F.when(F.col("_size") > 0, F.col("_taken") % F.col("_size")).otherwise(0).cast("int")
    lengths = F.concat(F.array_repeat(F.lit(0), whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    words = F.col("_words")
    # What follows the last word taken is the last part of a split with a limit.
    tail = F.expr(r"element_at(split(ltrim('\t\n\u000B\f\r ', text), '[\\x20\\x09-\\x0D]+', _words + 1), -1)")
    cut = F.expr("rtrim('\t\n\u000B\f\r ', substring(text, 1, length(text) - length(_tail)))")
    text = F.when(words == 0, F.col("text")).otherwise(cut)
    rows = joined.withColumn("_words", F.explode(lengths)).withColumn("_tail", F.when(words > 0, tail)).withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(words == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
