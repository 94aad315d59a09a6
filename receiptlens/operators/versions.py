"""Latest version per key: an associative, order-independent merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the ``payload`` of the row greatest in ``order``.

    ``order`` compares field by field with NULL lowest; it should end in a
    unique line identity so no tie is left. ``max_by`` is associative and
    commutative, so partial aggregates combine map-side, a re-sent line
    changes nothing and the result does not depend on the order lines are
    merged in. The output keeps ``key``, ``order`` and ``payload`` columns.
    """
    keep = [c for c in dict.fromkeys((*order, *payload)) if c != key]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*keep), F.struct(*order)).alias("_latest"))
        .select(key, *[F.col("_latest")[c].alias(c) for c in keep])
    )
