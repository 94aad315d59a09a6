"""Streaming reads of export-line files and helpers shared by the stream jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from receiptlens.sources.exports import LINE_SCHEMA


def read_line_stream(spark: SparkSession, folder: str, name: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines as a stream: every Parquet line file in ``folder`` that ``name`` matches becomes part of a micro-batch once.

    ``name`` may be a pattern, and what it matches a file or a table's folder of part files.
    """
    # A stream reads a plain path as a folder only; as a pattern it may be either.
    pattern = name if any(c in name for c in "*?[{") else f"{name[:-1]}[{name[-1]}]"
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
