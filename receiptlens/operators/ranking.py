"""Per-group ranking, top-k and rank pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending(c: str, nulls_first: bool) -> Column:
    return F.col(c).desc_nulls_first() if nulls_first else F.col(c).desc_nulls_last()


def number_rows(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: 1, 2, ... without gaps within each partition, in ``order``.

    A NULL partition value is one partition. Followed by a ``rank <= k``
    filter, Catalyst plans a ``WindowGroupLimit`` that keeps only the top k
    rows per partition before and after the shuffle.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def pivot_ranks(ranked: DataFrame, keys: Sequence[str], rank: str, value: str, k: int, name: str = "rank_{}_brand") -> DataFrame:
    """One row per ``keys`` with columns ``rank_1 .. rank_k`` holding ``value``; NULL when absent."""
    return ranked.groupBy(*keys).agg(
        *[F.max(F.when(F.col(rank) == i, F.col(value))).alias(name.format(i)) for i in range(1, k + 1)]
    )


def number_rows_by_range(
    df: DataFrame, partition: str, order: Sequence[Column], name: str = "rank", parts: int | None = None
) -> DataFrame:
    """``number_rows`` for groups too large to sort in one task.

    The rows are range-partitioned on ``(partition, order...)``, so one big
    group spreads over many tasks in order, then sorted within each task and
    checkpointed, which fixes every row's place. Each task's rows of a group
    are contiguous; a small table of per-task counts (tasks x groups rows)
    gives each task's offset within the group, and a row's number is that
    offset plus its place in the task. The result equals ``number_rows``.
    """
    from receiptlens.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(partition).asc_nulls_first(), *order]
    placed = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id puts the task index in the upper 31 bits.
    placed = placed.withColumn("_task", F.shiftright("_row_id", 33)).withColumn(
        "_place", F.col("_row_id") - F.shiftleft(F.col("_task"), 33)
    )
    spans = placed.groupBy("_task", F.col(partition).alias("_group")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = placed.join(
        F.broadcast(spans), (placed["_task"] == spans["_task"]) & placed[partition].eqNullSafe(spans["_group"]), "inner"
    )
    rank = (F.col("_before") + F.col("_place") - F.col("_first") + 1).cast("int")
    return numbered.select(*[placed[c] for c in df.columns], rank.alias(name))
