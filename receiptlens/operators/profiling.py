"""Reusable data-quality checks. Each returns a small DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_where(df: DataFrame, predicate: Column | None = None, name: str = "n") -> DataFrame:
    """One row: rows where ``predicate`` is true (all rows when None); 0 on empty input."""
    n = F.count(F.lit(1)) if predicate is None else F.count_if(F.coalesce(predicate, F.lit(False)))
    return df.agg(n.cast("bigint").alias(name))


def distinct_count(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """One row: exact number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(col).cast("bigint").alias(name))


def not_in_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str = "n") -> DataFrame:
    """Distinct non-null child keys absent from the parent, with SQL ``NOT IN`` semantics.

    ``NOT IN`` yields nothing once the parent holds a NULL key, so the count is
    0 then; an empty parent leaves every distinct child key. Child keys and
    parent keys are tagged, unioned and grouped once by key (one shuffle,
    combined map-side), then folded into one row: no broadcast of either
    side, no cross join.
    """
    tagged = child.select(F.col(child_key).alias("_k"), F.lit(True).alias("_in_child"), F.lit(False).alias("_in_parent")).unionByName(
        parent.select(F.col(parent_key).alias("_k"), F.lit(False).alias("_in_child"), F.lit(True).alias("_in_parent"))
    )
    per_key = tagged.groupBy("_k").agg(F.max("_in_child").alias("_c"), F.max("_in_parent").alias("_p"))
    folded = per_key.agg(
        F.count_if(F.col("_k").isNotNull() & F.col("_c") & ~F.col("_p")).alias("_orphans"),
        F.coalesce(F.max(F.col("_k").isNull() & F.col("_p")), F.lit(False)).alias("_parent_null"),
    )
    return folded.select(F.when(F.col("_parent_null"), F.lit(0)).otherwise(F.col("_orphans")).cast("bigint").alias(name))


def with_share(grouped: DataFrame, count_col: str = "n", name: str = "pct") -> DataFrame:
    """Adds each group's count over the total of all groups, as a double.

    The total is a window over the grouped rows, which number as many as the
    distinct group values (states, roles, months, days), not the input rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(name, F.col(count_col).cast("double") / total.cast("double"))


def distribution(df: DataFrame, groups: Sequence[Column], share: bool = True, count_name: str = "n") -> DataFrame:
    """Rows per group value (NULL is a group), with shares of the total when ``share``."""
    out = df.groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    return with_share(out, count_name) if share else out


def value_ranges(df: DataFrame, ranges: dict[str, tuple[str, str]]) -> DataFrame:
    """One row of min and max per column: ``{col: (min_name, max_name)}``."""
    aggs = []
    for col, (lo, hi) in ranges.items():
        aggs += [F.min(col).alias(lo), F.max(col).alias(hi)]
    return df.agg(*aggs)


def duplicate_keys(df: DataFrame, key: str, min_rows: int = 2, name: str = "n") -> DataFrame:
    """Key values (NULL included) found on ``min_rows`` rows or more, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name)).filter(F.col(name) >= min_rows)
