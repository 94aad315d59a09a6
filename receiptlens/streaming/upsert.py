"""Streaming merge of receipt or user lines into latest-version tables.

Each micro-batch adds its own latest version per id, so it costs what it
brings, however large the table is, and a batch that is replayed changes
nothing. From time to time several batches become one. Reading the table takes
the latest version over what is left: an associative maximum over a total
order, so the order in which lines arrive changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from receiptlens.operators.versions import latest_per_key
from receiptlens.plans.latest import RECEIPTS_LATEST_SQL, USERS_LATEST_SQL
from receiptlens.plans.models import RECEIPT_HEADER_FIELDS, RECEIPT_TEXT_FIELDS, RECEIPTS_CLEAN_COLUMNS, USERS_CLEAN_COLUMNS, receipts_clean, users_clean
from receiptlens.sources.exports import LINE_SCHEMA, USER_FIELDS, parse_documents
from receiptlens.sources.snapshots import Snapshots
from receiptlens.streaming.sources import run_to_end

LANDING = ("received_at", "src_file", "line_no")


def _typed_receipts(lines: DataFrame) -> DataFrame:
    return receipts_clean(parse_documents(lines, RECEIPT_HEADER_FIELDS, LANDING, RECEIPT_TEXT_FIELDS), keep=LANDING)


def _typed_users(lines: DataFrame) -> DataFrame:
    return users_clean(parse_documents(lines, USER_FIELDS, keep=LANDING), keep=LANDING)


class LatestTable(NamedTuple):
    """How lines become rows of a latest-version table."""

    typed: Callable[[DataFrame], DataFrame]
    key: str
    version: str
    payload: tuple[str, ...]

    def merge(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, (self.version, *LANDING), self.payload)

    def upsert(self, lines_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream merging lines into ``table``. A table belongs to one checkpoint."""
        stored = Snapshots(lines_stream.sparkSession, table)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            stored.add(batch_id, self.typed(batch), self.merge)

        writer = lines_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start() if available_now else writer.start()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The latest version of each id over all batches so far."""
        rows = Snapshots(spark, table).read()
        if rows is None:
            rows = self.typed(spark.createDataFrame([], LINE_SCHEMA))
        return self.merge(rows).select(*self.payload)


RECEIPTS = LatestTable(_typed_receipts, "receipt_id", "modify_date", RECEIPTS_CLEAN_COLUMNS)
USERS = LatestTable(_typed_users, "user_id", "last_login", USERS_CLEAN_COLUMNS)


def run_receipts_upsert(spark: SparkSession, lines_stream: DataFrame, root: str) -> DataFrame:
    run_to_end(RECEIPTS.upsert(lines_stream, f"{root}/receipts_latest", f"{root}/_checkpoint"))
    return RECEIPTS.read(spark, f"{root}/receipts_latest")


def run_users_upsert(spark: SparkSession, lines_stream: DataFrame, root: str) -> DataFrame:
    run_to_end(USERS.upsert(lines_stream, f"{root}/users_latest", f"{root}/_checkpoint"))
    return USERS.read(spark, f"{root}/users_latest")


# ---- reference SQL (DuckDB): the merged tables equal the batch latest versions ----

STREAM_RECEIPTS_UPSERT_SQL = RECEIPTS_LATEST_SQL
STREAM_USERS_UPSERT_SQL = USERS_LATEST_SQL
