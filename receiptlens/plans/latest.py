"""Latest-version tables: one row per receipt or user id.

Receipts are re-sent identically and updated later with a newer modify date;
users come again with a later login. The latest version is the document with
the greatest version timestamp, ties going to the line that landed later
(``received_at``, then ``src_file``, then ``line_no``). Because that order is
total, the merge is a plain associative maximum and the same in batch and
streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.functions import epoch_millis_timestamp, object_id
from receiptlens.operators.lookups import small_enough_to_broadcast
from receiptlens.operators.versions import latest_per_key
from receiptlens.plans.models import (
    DOCUMENT_ITEMS,
    ITEMS_PURCHASED_COLUMNS,
    RECEIPTS_CLEAN_COLUMNS,
    USERS_CLEAN_COLUMNS,
    explode_items,
    item_header_fields,
    item_list_fault,
    models_sql,
    receipts_clean,
    sound_items,
    typed_items,
    users_clean,
)
from receiptlens.session import written_once
from receiptlens.sources.exports import RECEIPT_FIELDS, USER_FIELDS, document_field, parsed_documents

LANDING_ORDER = ("received_at", "src_file", "line_no")
RECEIPT_VERSION_ORDER = ("_version", *LANDING_ORDER)
USER_VERSION_ORDER = ("_version", *LANDING_ORDER)


def latest_raw_receipts(raw_receipts: DataFrame) -> DataFrame:
    """The raw document chosen for each receipt id; needs ``received_at, src_file, line_no``.

    The item list is left out, so the shuffle does not carry it.
    """
    fields = [f for f in RECEIPT_FIELDS if f != "rewardsReceiptItemList"]
    keyed = raw_receipts.select(
        object_id("_id").alias("_key"),
        epoch_millis_timestamp("modifyDate").alias("_version"),
        *LANDING_ORDER,
        *fields,
    )
    return latest_per_key(keyed, "_key", RECEIPT_VERSION_ORDER, fields).drop("_key", "_version")


def receipts_latest(raw_receipts: DataFrame) -> DataFrame:
    """Typed latest version of each receipt (columns as ``receipts_clean``)."""
    return receipts_clean(latest_raw_receipts(raw_receipts)).select(*RECEIPTS_CLEAN_COLUMNS)


def receipts_history(raw_receipts: DataFrame) -> DataFrame:
    """Every version of each receipt, with ``valid_to``: when the next version took its place.

    A version is a distinct modify date, NULL being the earliest; of documents
    that share it, the last to land stands. ``valid_to`` is NULL for the newest
    version. Re-sent lines are merged before versions are put in order.
    """
    fields = [f for f in RECEIPT_FIELDS if f != "rewardsReceiptItemList"]
    keyed = raw_receipts.withColumns({"_key": object_id("_id"), "_version": epoch_millis_timestamp("modifyDate")})
    versions = (
        keyed.filter(F.col("_key").isNotNull())
        .groupBy("_key", "_version")
        .agg(F.max_by(F.struct(*fields), F.struct(*LANDING_ORDER)).alias("_latest"))
        .select("_latest.*")
    )
    in_order = Window.partitionBy("receipt_id").orderBy(F.col("modify_date").asc_nulls_first())
    return receipts_clean(versions).withColumn("valid_to", F.lead("modify_date").over(in_order))


def superseded_lines(versions: DataFrame) -> DataFrame:
    """``(src_file, line_no)`` of documents that are no receipt's latest version, those without an id included.

    ``versions`` has ``receipt_id``, ``_version`` and the landing order of each
    document. Documents without an id are spread by line, so many of them do
    not meet in one task.
    """
    without_id = F.col("receipt_id").isNull()
    newest_first = Window.partitionBy("receipt_id", F.when(without_id, F.col("line_no"))).orderBy(
        *[F.col(c).desc_nulls_last() for c in RECEIPT_VERSION_ORDER]
    )
    ranked = versions.select("receipt_id", *RECEIPT_VERSION_ORDER).withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(without_id | (F.col("_rank") > 1)).select("src_file", "line_no")


def items_latest(lines: DataFrame) -> DataFrame:
    """Items of the latest version of each receipt only, from export lines.

    Each line is parsed once, into a stored table of receipts with their item
    lists. The few superseded lines are found there by ids and dates alone and
    left out of the flattening, so no item list is shuffled. A malformed item
    list fails the job only if it belongs to a latest version.
    """
    fields = item_header_fields() | {
        "_version": epoch_millis_timestamp(document_field("modifyDate")),
        "_items": F.col("_typed"),
        "_fault": item_list_fault(F.col("_parsed"), DOCUMENT_ITEMS, F.col("_typed")),
    }
    typed = {"_typed": typed_items(F.col("_parsed"), DOCUMENT_ITEMS)}
    receipts = written_once(parsed_documents(lines, LANDING_ORDER, fields, typed), "receipt-items")
    stale = written_once(superseded_lines(receipts), "superseded-lines")
    stale_side = F.broadcast(stale) if small_enough_to_broadcast(stale) else stale
    current = receipts.join(stale_side, ["src_file", "line_no"], "left_anti")
    return explode_items(current.withColumn("_items", sound_items(F.col("_items"), F.col("_fault"))), (), False)


def latest_raw_users(raw_users: DataFrame) -> DataFrame:
    keyed = raw_users.select(
        object_id("_id").alias("_key"),
        epoch_millis_timestamp("lastLogin").alias("_version"),
        *LANDING_ORDER,
        *USER_FIELDS,
    )
    return latest_per_key(keyed, "_key", USER_VERSION_ORDER, USER_FIELDS).drop("_key", "_version")


def users_latest(raw_users: DataFrame) -> DataFrame:
    """Typed latest version of each user (columns as ``users_clean``)."""
    return users_clean(latest_raw_users(raw_users)).select(*USERS_CLEAN_COLUMNS)



# ---- reference SQL (DuckDB) ----

LATEST_CTES_SQL = """,
receipt_versions AS (
  SELECT *, row_number() OVER (PARTITION BY receipt_id
    ORDER BY modify_date DESC NULLS LAST, received_at DESC, src_file DESC, line_no DESC) AS version_rank
  FROM receipts_clean WHERE receipt_id IS NOT NULL),
latest_receipt_lines AS (SELECT src_file, line_no FROM receipt_versions WHERE version_rank = 1),
latest_items AS (SELECT i.* FROM items_purchased i JOIN latest_receipt_lines USING (src_file, line_no)),
user_versions AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY last_login DESC NULLS LAST, received_at DESC, src_file DESC, line_no DESC) AS version_rank
  FROM users_clean WHERE user_id IS NOT NULL)"""

RECEIPTS_LATEST_SQL = models_sql(
    LATEST_CTES_SQL + "\nSELECT " + ", ".join(RECEIPTS_CLEAN_COLUMNS) + " FROM receipt_versions WHERE version_rank = 1"
)
USERS_LATEST_SQL = models_sql(LATEST_CTES_SQL + "\nSELECT " + ", ".join(USERS_CLEAN_COLUMNS) + " FROM user_versions WHERE version_rank = 1")
ITEMS_LATEST_SQL = models_sql(LATEST_CTES_SQL + "\nSELECT " + ", ".join(ITEMS_PURCHASED_COLUMNS) + " FROM latest_items")
RECEIPTS_HISTORY_SQL = models_sql(
    "SELECT "
    + ", ".join(RECEIPTS_CLEAN_COLUMNS)
    + """, lead(modify_date) OVER (PARTITION BY receipt_id ORDER BY modify_date NULLS FIRST) AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, modify_date
        ORDER BY received_at DESC, src_file DESC, line_no DESC) AS landed
      FROM receipts_clean WHERE receipt_id IS NOT NULL)
WHERE landed = 1"""
)
