"""Unique-key lookups and skew-safe left joins against them.

A key is safe to join on only if it sits on exactly one dimension row; a key
on two rows would fan the fact table out. One grouped aggregate finds those
keys (no self-join), and the lookup then holds at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.session import written_once


def unique_key_lookup(dim: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """``(key, value)`` for every non-null ``key`` found on exactly one row of ``dim``.

    Rows are counted before anything is dropped, so a key repeated on rows that
    agree, or whose value is NULL, is still refused. The value of a kept key is
    that one row's value and may be NULL. The partial aggregate collapses hot
    keys map-side, so a key on a third of all rows costs one row per task.
    With several key columns, the last is the key value and the others name
    its kind, so lookups on several kinds of key come out of one pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (
        dim.filter(F.col(keys[-1]).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(value).alias(value))
        .filter(F.col("_rows") == 1)
        .select(*keys, value)
    )


# Largest lookup, in rows, that is broadcast to every executor. A lookup row is
# a key and a brand code, a few dozen bytes, so this caps a broadcast at a few
# tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def small_enough_to_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``lookup`` holds at most ``max_rows`` rows, counted without reading more."""
    return lookup.limit(max_rows + 1).count() <= max_rows


# Rows of one key above which a shuffled join spreads them over several tasks.
HOT_KEY_ROWS = 1_000_000


def hot_keys(fact: DataFrame, key: str, min_rows: int) -> DataFrame:
    """``_hot_key``: the non-null values of ``key`` on more than ``min_rows`` rows, stored.

    Rows are counted before they are shuffled, so a key on a third of all rows
    costs one row per task. There are at most (rows / ``min_rows``) such keys.
    """
    counts = fact.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return written_once(counts.filter(F.col("_rows") > min_rows).select("_hot_key"), "hot-keys")


def left_join_unique(
    fact: DataFrame,
    fact_key: str,
    lookup: DataFrame,
    lookup_key: str,
    values: Sequence[tuple[str, str]],
    null_spread: int = 64,
    max_broadcast_rows: int | None = MAX_BROADCAST_ROWS,
    broadcast: bool | None = None,
    kind: tuple[str, str] | None = None,
    hot_key_rows: int | None = None,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Left join ``fact`` to a lookup with at most one row per key.

    Adds each ``(lookup column, output name)`` of ``values``; the fact row
    count never changes. NULL fact keys cannot match anything, yet in a
    shuffled join they would all hash to one partition (here they are a third
    of all items or more). The join therefore pairs the key with a small
    salt that is 0 for every real key and spreads NULL-key rows over
    ``null_spread`` values, so they scatter across tasks and still match
    nothing.

    ``kind=(lookup column, value)`` joins against only the lookup rows of that
    kind, so one lookup holding several kinds of key serves several joins.

    Keys on more than ``hot_key_rows`` rows (default ``HOT_KEY_ROWS``) are
    salted over as many values, and their few lookup rows repeated for each. To
    find them, a shuffled join first counts the keys of ``fact``, unless that is
    a stream. If ``fact`` is costly to run, pass a stored table with the same
    rows' keys as ``count_keys_in``.

    The lookup is broadcast only after counting that it holds at most
    ``max_broadcast_rows`` rows (None skips the count and leaves the choice to
    the optimizer); a larger lookup takes the shuffled join. A caller that has
    already counted passes ``broadcast`` instead.
    """
    if broadcast is None:
        broadcast = max_broadcast_rows is not None and small_enough_to_broadcast(lookup, max_broadcast_rows)
    if kind:
        lookup = lookup.filter(F.col(kind[0]) == kind[1])
    spread = F.pmod(F.xxhash64(*fact.columns), F.lit(null_spread))
    rows, salted, lookup_salts = fact, F.col(fact_key).isNull(), F.array(F.lit(0))
    if not broadcast and not fact.isStreaming:
        hot = hot_keys(fact if count_keys_in is None else count_keys_in, fact_key, hot_key_rows or HOT_KEY_ROWS)
        hot = F.broadcast(hot) if small_enough_to_broadcast(hot) else hot
        rows = fact.join(hot, F.col(fact_key) == F.col("_hot_key"), "left")
        salted = salted | F.col("_hot_key").isNotNull()
        lookup = lookup.join(hot, F.col(lookup_key) == F.col("_hot_key"), "left")
        lookup_salts = F.when(F.col("_hot_key").isNotNull(), F.sequence(F.lit(0), F.lit(null_spread - 1))).otherwise(lookup_salts)
    salted_fact = rows.select(*fact.columns, F.when(salted, spread).otherwise(F.lit(0)).cast("int").alias("_fact_salt"))
    sources = list(dict.fromkeys(src for src, _ in values))
    keyed_lookup = lookup.select(
        F.col(lookup_key).alias("_lookup_key"),
        F.explode(lookup_salts).alias("_lookup_salt"),
        *[F.col(src).alias(f"_value_{src}") for src in sources],
    )
    if broadcast:
        keyed_lookup = F.broadcast(keyed_lookup)
    # Plain columns as keys: a struct of them would be shuffled beside the columns themselves.
    same_key = (F.col(fact_key) == F.col("_lookup_key")) & (F.col("_fact_salt") == F.col("_lookup_salt"))
    return salted_fact.join(keyed_lookup, same_key, "left").select(
        *fact.columns, *[F.col(f"_value_{src}").alias(dst) for src, dst in values]
    )
