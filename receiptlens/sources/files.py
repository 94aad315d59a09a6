"""Read JSON-lines export files, plain or gzip-compressed, as export lines.

Every line keeps its file and its position there, so bad lines can be traced
back and repeats told apart, however Spark divides the files into tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.operators.lookups import small_enough_to_broadcast
from receiptlens.session import ensure_checkpoint_dir


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """``src_file, line_no, received_at, doc`` of every line in the files below ``folder``.

    ``src_file`` is the path below ``folder`` without ``.gz``, ``line_no``
    counts from 1 and ``received_at`` is when the file was last changed. Only a
    line feed ends a line; the text is unchanged and empty lines are kept. A
    folder without files gives no lines.

    The files are read twice: once to count the lines of each split, which
    gives a split's first line number, and once for the text. So no file has to
    fit in one task, and only one small row for each split is moved.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("doc"),
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    numbered = splits.select("_path", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint()
    side = F.broadcast(numbered) if small_enough_to_broadcast(numbered) else numbered
    return lines.join(side, ["_path", "_block"]).select(
        _name_below(folder).alias("src_file"), (F.col("_row") + F.col("_shift")).alias("line_no"), "received_at", "doc"
    )


def _name_below(folder: str) -> Column:
    """The file's path below ``folder``, decoded from its URI and without the compression suffix."""
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    below = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    return F.regexp_replace(below, r"\.gz$", "")


def load_export_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``entity, src_file, line_no, doc`` of every line in each entity's folder, bad lines included."""
    parts = [
        read_export_files(spark, folder).select(F.lit(entity).alias("entity"), "src_file", "line_no", "doc")
        for entity, folder in folders.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
