"""Table sinks: full-refresh tables published by name for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from receiptlens.sources.snapshots import Snapshots


def replace_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write ``df`` as the full contents of the table at ``path`` and return the written table.

    Until all of it is written, the table reads as before; a rerun after a stop
    yields the same table, never an append. With ``name`` it is published to SQL.
    """
    written = Snapshots(df.sparkSession, path).replace(df)
    if name:
        written.createOrReplaceTempView(name)
    return written
