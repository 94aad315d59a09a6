"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.session import new_run_dir

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Cuts lineage like ``checkpoint()`` but computes the plan only once, and the
    files outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that return the columns they are given and name their own helper columns ``_...``.

    Given columns that begin with an underscore go by another name meanwhile, so
    none is overwritten or mistaken for a helper.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        prefix = "given"
        while any(column.lower().startswith(prefix) for column in docs.columns):
            prefix += "_"
        names = {column: prefix + column for column in docs.columns if column.startswith("_")}
        if not names:
            return operator(docs, *args, **options)
        renamed = operator(docs.withColumnsRenamed(names), *args, **options)
        return renamed.withColumnsRenamed({other: column for column, other in names.items()})

    return run


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with the text as UTF-8 bytes; a null text is empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def some_texts(docs: DataFrame, ids: DataFrame, count: int) -> list[tuple]:
    """``(text bytes, *other columns of ids)`` of at most ``count`` documents: those whose ``doc_id`` hashes lowest in ``ids``."""
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    rows = id_and_bytes(docs).join(F.broadcast(chosen), "doc_id").drop("doc_id").limit(count).collect()
    return [(bytes(text), *others) for text, *others in rows]


def map_rows(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[dict]], schema: str, batch: int = 2000) -> DataFrame:
    """Run a generator over each partition's rows in Arrow batches.

    ``rows`` gets the partition's rows as dicts and yields dicts in ``schema``;
    rows are handed back every ``batch`` rows, so memory stays bounded.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[dict]:
            for got in batches:
                for start in range(0, got.num_rows, 256):
                    yield from got.slice(start, 256).to_pylist()

        held: list[dict] = []
        for row in rows(each()):
            held.append(row)
            if len(held) >= batch:
                yield pa.RecordBatch.from_pylist(held, schema=arrow)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)

    return df.mapInArrow(run, schema)
