"""Streaming ingest: receipt lines to typed receipt rows and item rows.

Each micro-batch is written to its own ``batch_id=N`` partition with
overwrite mode, so a batch replayed after a stop replaces exactly what it
wrote before: no line is lost (the checkpoint commits the batch only after
the write) and none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from receiptlens.plans.models import ITEMS_PURCHASED_COLUMNS, RECEIPTS_CLEAN_COLUMNS, items_from_documents, models_sql, receipts_clean
from receiptlens.sources.exports import RECEIPT_FIELDS, land_raw, quarantine
from receiptlens.streaming.sources import run_to_end

LINE_KEY = ("src_file", "line_no")


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def ingest_receipts(lines_stream: DataFrame, table: str, quarantine_table: str, checkpoint: str, available_now: bool = True):
    """Start the stream: typed receipts (keyed by line) to ``table``, bad lines to ``quarantine_table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch's files: cached, their texts would take many times the files' compressed size.
        typed = receipts_clean(land_raw(batch, RECEIPT_FIELDS), keep=LINE_KEY)
        typed.write.mode("overwrite").parquet(_batch_path(table, batch_id))
        quarantine({"receipts": batch}).write.mode("overwrite").parquet(_batch_path(quarantine_table, batch_id))

    writer = lines_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def flatten_items(lines_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the stream: item rows keyed by ``(src_file, line_no, item_index)`` to ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        items = items_from_documents(batch, keep=LINE_KEY, with_position=True)
        items.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    writer = lines_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def typed_receipts_table(spark, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LINE_KEY, *RECEIPTS_CLEAN_COLUMNS)


def run_ingest(spark, lines_stream: DataFrame, root: str) -> DataFrame:
    """Run the ingest to the end of the available lines and read the typed table back."""
    run_to_end(ingest_receipts(lines_stream, f"{root}/receipts", f"{root}/bad_lines", f"{root}/_checkpoint"))
    return typed_receipts_table(spark, f"{root}/receipts")


def run_flatten(spark, lines_stream: DataFrame, root: str) -> DataFrame:
    run_to_end(flatten_items(lines_stream, f"{root}/items", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/items").drop("batch_id")



# ---- reference SQL (DuckDB): the tables the streams end with once every line is read ----

STREAM_INGEST_RECEIPTS_SQL = models_sql("SELECT src_file, line_no, " + ", ".join(RECEIPTS_CLEAN_COLUMNS) + " FROM receipts_clean")
STREAM_ITEMS_PURCHASED_SQL = models_sql(
    "SELECT src_file, line_no, CAST(item_index AS INTEGER) AS item_index, " + ", ".join(ITEMS_PURCHASED_COLUMNS) + " FROM items_purchased"
)
