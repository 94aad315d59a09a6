"""Projections whose expressions run exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *cols: Column | str) -> DataFrame:
    """``df.select(*cols)`` that later filters cannot make the optimizer repeat.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the condition, so a filter on a parsed or aggregated
    column would evaluate that expression once in the filter and again in the
    projection. Emitting the row through a one-element ``inline_outer``
    generator stops the push at this point; the outer form also keeps the
    optimizer from inferring a size filter on the array.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline_outer(F.array(F.struct(*exprs))))
