"""Diagnostics beyond the audit: header/item mismatches, duplicate users, shared
brand keys, brand clusters, approximate counts for dashboards, scan-lag
quantiles and late-landing lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from receiptlens.functions import amount, hours_between, strict_int, utc_month_start, whole_hours_between
from receiptlens.operators.components import HOT_KEY_EDGES, connected_components
from receiptlens.operators.projection import select_once
from receiptlens.plans.models import (
    RECEIPT_HEADER_FIELDS,
    USERS_CLEAN_COLUMNS,
    documents_with_items,
    models_sql,
    receipt_columns,
    with_cpg_id,
)
from receiptlens.sources.exports import LINE_KEY, document_field

# Relative standard deviation of the approximate distinct counts. 0.01 keeps
# every group within a few percent (the estimator is near exact for small
# groups) at about 16 KB of sketch per group.
APPROX_RSD = 0.01


def _sum_or_null(values: Column, dtype: str) -> Column:
    """Sum of the non-null elements of an array column; NULL when there are none."""
    start = F.lit(None).cast(dtype)
    return F.aggregate(values, start, lambda acc, x: F.coalesce(acc + x, acc, x).cast(dtype))


def receipt_item_mismatches(lines: DataFrame) -> DataFrame:
    """Receipt lines whose header item count or total disagrees with their items.

    Each document is parsed once, items included, and its items are summed
    inside the row with array functions: no explode, no shuffle.
    """
    fields = {field: document_field(field) for field in RECEIPT_HEADER_FIELDS}
    documents = documents_with_items(lines, LINE_KEY, fields)
    parsed = documents.select(*LINE_KEY, *receipt_columns(), "_items")
    items = F.col("_items")
    typed = select_once(
        parsed,
        *[c for c in parsed.columns if c != "_items"],
        _sum_or_null(F.transform(items, lambda x: strict_int(x["quantityPurchased"]).cast("bigint")), "bigint").alias("item_quantity"),
        _sum_or_null(F.transform(items, lambda x: amount(x["itemPrice"]).cast(DecimalType(38, 4))), "decimal(38,4)").alias("item_spend"),
    )
    header_items, header_spend = F.col("purchased_item_count"), F.col("total_spent")
    differs = ~header_items.eqNullSafe(F.col("item_quantity")) | ~header_spend.eqNullSafe(F.col("item_spend"))
    return typed.filter(differs).select(
        "src_file",
        "line_no",
        "receipt_id",
        header_items.alias("header_items"),
        "item_quantity",
        header_spend.alias("header_spend"),
        "item_spend",
    )


def duplicate_user_rows(users: DataFrame) -> DataFrame:
    """User ids on two or more rows, with row and distinct-version counts."""
    version = F.struct(*[F.col(c) for c in USERS_CLEAN_COLUMNS])
    return (
        users.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_distinct(version).cast("bigint").alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
    )


def _brand_keys(brands: DataFrame) -> DataFrame:
    """One row per brand row and key kind: ``_id, brand_code, key_type, key_value``."""
    keys = F.array(
        F.struct(F.lit("barcode").alias("key_type"), F.col("barcode").alias("key_value")),
        F.struct(F.lit("cpg_id").alias("key_type"), F.col("cpg_id").alias("key_value")),
    )
    return (
        with_cpg_id(brands)
        .select("_id", "brand_code", F.explode(keys).alias("_k"))
        .select("_id", "brand_code", "_k.key_type", "_k.key_value")
        .filter(F.col("key_value").isNotNull())
    )


def shared_brand_keys(brands: DataFrame) -> DataFrame:
    """Barcodes and manufacturer ids on two or more brand rows, with their distinct codes."""
    return (
        _brand_keys(brands)
        .groupBy("key_type", "key_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_distinct("brand_code").cast("bigint").alias("n_codes"))
        .filter(F.col("n_rows") >= 2)
    )


def brand_key_clusters(brands: DataFrame, hot_key_edges: int = HOT_KEY_EDGES) -> DataFrame:
    """Brand ids grouped into clusters linked by a shared barcode or manufacturer id."""
    with_id = brands.filter(F.col("_id").isNotNull())
    links = _brand_keys(with_id).select(F.col("_id").alias("node"), F.struct("key_type", "key_value").alias("key"))
    labels = connected_components(with_id.select(F.col("_id").alias("node")), links, hot_key_edges=hot_key_edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("_id"), F.col("label").alias("cluster_id"), "cluster_size")


# Log of a sketch's size; 14 gives a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def receipt_sketches(resolved: DataFrame) -> DataFrame:
    """``(purchase_month, brand_code, receipts)``: a sketch of the receipts of each month and brand.

    A sketch of few receipts is a short list of them; only large groups grow to
    the full size. Stored sketches can be merged over any months or brands.
    """
    return resolved.groupBy(
        utc_month_start("purchase_date").alias("purchase_month"), F.col("resolved_brand_code").alias("brand_code")
    ).agg(F.hll_sketch_agg("receipt_id", SKETCH_LOG_SIZE).alias("receipts"))


def approx_receipts(sketches: DataFrame, *groups: Column | str) -> DataFrame:
    """Approximate distinct receipts per ``groups`` (months into quarters, for example) from stored sketches alone."""
    return sketches.groupBy(*groups).agg(F.hll_sketch_estimate(F.hll_union_agg("receipts")).alias("approx_receipts"))


def approx_distinct_item_barcodes(items: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return items.agg(F.approx_count_distinct("barcode", rsd).cast("bigint").alias("n"))


SCAN_LAG_QUANTILES = (0.5, 0.9, 0.99)


def scan_lag_quantiles(receipts: DataFrame, quantiles=SCAN_LAG_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of hours from purchase to scan (rank error ~1/accuracy)."""
    lags = receipts.filter(F.col("date_scanned").isNotNull() & F.col("purchase_date").isNotNull()).select(
        hours_between("date_scanned", "purchase_date").alias("lag")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        lags.agg(F.percentile_approx("lag", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 0)
        .select(F.posexplode("_v").alias("_pos", "lag_hours"))
        .select(F.element_at(qs, F.col("_pos") + 1).alias("q"), "lag_hours")
    )


LATE_AFTER_HOURS = 48


def late_receipt_lines(typed_lines: DataFrame, after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Receipt lines that landed more than ``after_hours`` after their scan.

    ``typed_lines`` are typed receipt rows keeping ``src_file, line_no, received_at``.
    """
    late = F.unix_micros("received_at") - F.unix_micros("date_scanned") > F.lit(after_hours * 3_600_000_000)
    return typed_lines.filter(F.col("date_scanned").isNotNull() & late).select(
        "src_file",
        "line_no",
        "receipt_id",
        "date_scanned",
        "received_at",
        whole_hours_between("received_at", "date_scanned").alias("hours_late"),
    )


# ---- reference SQL (DuckDB) for the exact diagnostics ----

RECEIPT_ITEM_MISMATCHES_SQL = models_sql(
    """,
line_items AS (
  SELECT src_file, line_no, CAST(sum(quantity_purchased) AS BIGINT) AS item_quantity,
         CAST(sum(item_price) AS DECIMAL(38,4)) AS item_spend
  FROM items_purchased GROUP BY src_file, line_no)
SELECT r.src_file, r.line_no, r.receipt_id, r.purchased_item_count AS header_items, l.item_quantity,
       r.total_spent AS header_spend, l.item_spend
FROM receipts_clean r LEFT JOIN line_items l USING (src_file, line_no)
WHERE r.purchased_item_count IS DISTINCT FROM l.item_quantity OR r.total_spent IS DISTINCT FROM l.item_spend"""
)
DUPLICATE_USER_ROWS_SQL = models_sql(
    "SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(DISTINCT struct_pack(state, role, active, user_id, created_date, last_login)) AS BIGINT) AS n_versions "
    "FROM users_clean WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2"
)
SHARED_BRAND_KEYS_SQL = models_sql(
    """,
brand_keys AS (
  SELECT 'barcode' AS key_type, barcode AS key_value, brand_code FROM brands_clean
  UNION ALL
  SELECT 'cpg_id', CASE WHEN json_valid(cpg) THEN json_extract_string(cpg, '$."$id"."$oid"') END, brand_code FROM brands_clean)
SELECT key_type, key_value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT brand_code) AS BIGINT) AS n_codes
FROM brand_keys WHERE key_value IS NOT NULL GROUP BY key_type, key_value HAVING count(*) >= 2"""
)
LATE_RECEIPT_LINES_SQL = models_sql(
    "SELECT src_file, line_no, receipt_id, date_scanned, CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at, "
    "CAST((epoch_us(received_at) - epoch_us(date_scanned)) // 3600000000 AS BIGINT) AS hours_late "
    "FROM receipts_clean WHERE date_scanned IS NOT NULL AND epoch_us(received_at) - epoch_us(date_scanned) > 48 * 3600000000"
)
