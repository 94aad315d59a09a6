"""Job entry points: each takes a SparkSession and the folder holding the export
line tables (``receipt_docs``, ``user_docs``, ``brand_docs`` as Parquet) and
returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receiptlens.plans import activity, audit, baskets, daily, diagnostics, fields, latest, models, refresh, trends
from receiptlens.plans import leaderboard as lb
from receiptlens.session import job_dir, new_run_dir
from receiptlens.sources import exports
from receiptlens.sources.sinks import replace_table
from receiptlens.streaming import ingest, leaderboard_refresh, upsert
from receiptlens.streaming.sources import read_line_stream


def receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.spread_lines(exports.read_export_lines(spark, source_dir, "receipt_docs"))


def user_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.spread_lines(exports.read_export_lines(spark, source_dir, "user_docs"))


def brand_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.spread_lines(exports.read_export_lines(spark, source_dir, "brand_docs"))


def receipt_documents(spark: SparkSession, source_dir: str, fields=exports.RECEIPT_FIELDS, keep=("src_file", "line_no")) -> DataFrame:
    """Receipt documents with only ``fields`` parsed, plus the ``keep`` line columns."""
    return exports.parse_documents(receipt_lines(spark, source_dir), fields, keep=keep, as_written=models.RECEIPT_TEXT_FIELDS)


def entity_lines(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "receipts": receipt_lines(spark, source_dir),
        "users": user_lines(spark, source_dir),
        "brands": brand_lines(spark, source_dir),
    }


# ---- landing ----------------------------------------------------------------


def _written(spark: SparkSession, name: str, df: DataFrame, source_dir: str) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing the last one from this source), publish it and read it back."""
    return replace_table(df, f"{job_dir(spark, 'tables', source_dir)}/{name}", name)


def _landed(spark: SparkSession, entity: str, lines: DataFrame, source_dir: str) -> DataFrame:
    """Write an export's raw table and, beside it, its bad lines with file and line number."""
    _written(spark, f"bad_{entity}_lines", exports.quarantine({entity: lines}), source_dir)
    return _written(spark, f"raw_{entity}", exports.land_raw(lines, exports.ENTITY_TABLES[entity][1]), source_dir)


def _published(name: str, df: DataFrame) -> DataFrame:
    """Make ``df`` queryable from SQL as ``name``."""
    df.createOrReplaceTempView(name)
    return df


def land_receipts_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw all-text receipts table and return it."""
    return _landed(spark, "receipts", receipt_lines(spark, source_dir), source_dir)


def land_users_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landed(spark, "users", user_lines(spark, source_dir), source_dir)


def land_brands_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landed(spark, "brands", brand_lines(spark, source_dir), source_dir)


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every line that is not one JSON object, from all three exports."""
    return _written(spark, "bad_lines", exports.quarantine(entity_lines(spark, source_dir)), source_dir)


def export_file_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the per-file validation report."""
    return _written(spark, "export_file_health", exports.export_file_health(entity_lines(spark, source_dir)), source_dir)


def export_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field the exports carry, declared or not, with its JSON types."""
    return fields.export_field_profile(entity_lines(spark, source_dir))


# ---- typed models ----------------------------------------------------------


def _raw_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.land_raw(brand_lines(spark, source_dir), exports.BRAND_FIELDS)


def users_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published("users_clean", models.users_clean(exports.user_documents(user_lines(spark, source_dir))))


def brands_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published("brands_clean", models.brands_clean(_raw_brands(spark, source_dir)))


def receipts_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published("receipts_clean", models.receipts_clean(receipt_documents(spark, source_dir, models.RECEIPT_HEADER_FIELDS)))


def items_purchased(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published("items_purchased", models.items_from_documents(receipt_lines(spark, source_dir)))


# ---- brand resolution and leaderboard ----------------------------------------


def unique_partner_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.unique_partner_lookup(brands_clean(spark, source_dir))


def unique_barcode_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.unique_barcode_lookup(brands_clean(spark, source_dir))


def resolve_item_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.resolve_item_brands(items_purchased(spark, source_dir), brands_clean(spark, source_dir))


def brand_metrics_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.brand_metrics_by_month(resolve_item_brands(spark, source_dir))


def rank_by_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.rank_brands(brand_metrics_by_month(spark, source_dir), lb.RECEIPTS_SCANNED, "receipts_scanned")


def rank_by_average_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.rank_brands(brand_metrics_by_month(spark, source_dir), lb.AVERAGE_ITEM_SPEND, "avg_spend")


def rank_by_total_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.rank_brands(brand_metrics_by_month(spark, source_dir), lb.TOTAL_SPEND, "total_spend")


def rank_by_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """'Items Purchased', ordered by total spend, as on the leaderboard."""
    return lb.rank_brands(brand_metrics_by_month(spark, source_dir), lb.ITEMS_PURCHASED, "total_spend")


def top_brands_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.top_brands_long(brand_metrics_by_month(spark, source_dir))


def top_brands_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship monthly leaderboard, also readable from SQL by its name."""
    return _published("top_brands_by_month", lb.leaderboard(items_purchased(spark, source_dir), brands_clean(spark, source_dir)))


def top_brands_by_month_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.leaderboard(items_purchased(spark, source_dir), brands_clean(spark, source_dir), corrected=True)


def resolution_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where an item's possible brands disagree, to audit the fallback chain."""
    return lb.resolution_conflicts(resolve_item_brands(spark, source_dir))


def brand_month_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each resolved brand's share of its month's item spend and receipts."""
    return lb.brand_month_share(resolve_item_brands(spark, source_dir))


def brand_resolution_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.resolution_paths(resolve_item_brands(spark, source_dir))


def refresh_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, quarantine, type and publish all tables, replacing those of the last run on this source."""
    return refresh.refresh_models(spark, entity_lines(spark, source_dir), job_dir(spark, "refresh_models", source_dir))


# ---- audit -------------------------------------------------------------------------


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_purchased(spark, source_dir)


def items_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_row_count(_items(spark, source_dir))


def items_missing_brand_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_missing_brand_keys(_items(spark, source_dir))


def items_distinct_barcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_distinct_barcodes(_items(spark, source_dir))


def items_orphan_barcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_orphan_barcodes(_items(spark, source_dir), brands_clean(spark, source_dir))


def items_missing_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_missing_user(_items(spark, source_dir))


def items_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_distinct_users(_items(spark, source_dir))


def items_orphan_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_orphan_users(_items(spark, source_dir), users_clean(spark, source_dir))


def items_by_user_role(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_by_user_role(_items(spark, source_dir), users_clean(spark, source_dir))


def reconcile_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.reconcile_quantity(_items(spark, source_dir), receipts_clean(spark, source_dir))


def reconcile_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.reconcile_spend(_items(spark, source_dir), receipts_clean(spark, source_dir))


def items_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_value_ranges(_items(spark, source_dir))


def items_zero_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_zero_price(_items(spark, source_dir))


def items_missing_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_missing_price(_items(spark, source_dir))


def items_missing_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.items_missing_quantity(_items(spark, source_dir))


def receipts_reason_without_bonus(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_reason_without_bonus(receipts_clean(spark, source_dir))


def receipts_award_null_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_award_null_patterns(receipts_clean(spark, source_dir))


def receipts_missing_scan_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_missing_scan_date(receipts_clean(spark, source_dir))


def receipts_missing_purchase_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_missing_purchase_date(receipts_clean(spark, source_dir))


def receipts_scan_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_scan_lag(receipts_clean(spark, source_dir))


def receipts_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_duplicate_ids(receipts_clean(spark, source_dir))


def receipts_bonus_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_bonus_range(receipts_clean(spark, source_dir))


def receipts_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.receipts_monthly_summary(receipts_clean(spark, source_dir))


def brands_key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.brands_key_cardinality(brands_clean(spark, source_dir))


def brands_missing_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.brands_missing_code(brands_clean(spark, source_dir))


def brands_test_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.brands_test_share(brands_clean(spark, source_dir))


def users_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.users_by_state(users_clean(spark, source_dir))


def users_by_active(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.users_by_active(users_clean(spark, source_dir))


def users_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.users_by_role(users_clean(spark, source_dir))


def users_signups_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.users_signups_by_month(users_clean(spark, source_dir))


def users_logins_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.users_logins_by_month(users_clean(spark, source_dir))


def quality_scalar_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen counting checks, written as a findings table and read back."""
    findings = audit.scalar_checks(
        _items(spark, source_dir), receipts_clean(spark, source_dir), brands_clean(spark, source_dir), users_clean(spark, source_dir)
    )
    return replace_table(findings, job_dir(spark, "quality_scalar_checks", source_dir) + "/findings")


# ---- latest versions ----------------------------------------------------------------


def _raw_receipts_landed(spark: SparkSession, source_dir: str, fields=exports.RECEIPT_FIELDS) -> DataFrame:
    return receipt_documents(spark, source_dir, fields, keep=latest.LANDING_ORDER)


def receipts_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of each receipt, written as a table that replaces the last one."""
    raw = _raw_receipts_landed(spark, source_dir, models.RECEIPT_HEADER_FIELDS)
    return _written(spark, "receipts_latest", latest.receipts_latest(raw), source_dir)


def users_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of each user, written as a table that replaces the last one."""
    raw = exports.parse_documents(user_lines(spark, source_dir), exports.USER_FIELDS, keep=latest.LANDING_ORDER)
    return _written(spark, "users_latest", latest.users_latest(raw), source_dir)


def receipts_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each receipt with the end of its validity, written as a table."""
    raw = _raw_receipts_landed(spark, source_dir, models.RECEIPT_HEADER_FIELDS)
    return _written(spark, "receipts_history", latest.receipts_history(raw), source_dir)


def items_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest.items_latest(receipt_lines(spark, source_dir))


def user_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts and spend per user and purchase month, latest receipt versions only."""
    return activity.user_monthly_activity(
        latest.receipts_latest(_raw_receipts_landed(spark, source_dir, models.RECEIPT_HEADER_FIELDS))
    )


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users of each sign-up month scan receipts in the months around it."""
    raw_users = exports.parse_documents(user_lines(spark, source_dir), exports.USER_FIELDS, keep=latest.LANDING_ORDER)
    receipts = models.receipts_clean(receipt_documents(spark, source_dir, models.RECEIPT_HEADER_FIELDS))
    return activity.signup_cohort_retention(latest.users_latest(raw_users), receipts)


def top_brands_latest_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return lb.leaderboard(items_latest(spark, source_dir), brands_clean(spark, source_dir))


# ---- brands on receipts ----------------------------------------------------------------


def brands_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.brands_bought_together(resolve_item_brands(spark, source_dir))


def unmatched_barcode_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.unmatched_barcode_brands(resolve_item_brands(spark, source_dir))


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export files that no earlier run has loaded; what each file changed in the current tables."""
    return daily.DailyRefresh(spark, job_dir(spark, "daily_refresh", source_dir)).run(entity_lines(spark, source_dir))


# ---- over time ----------------------------------------------------------------------------


def brand_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.brand_buyers_by_month(resolve_item_brands(spark, source_dir))


def month_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each purchase month's receipts that had landed after each further month."""
    raw = _raw_receipts_landed(spark, source_dir, models.RECEIPT_HEADER_FIELDS)
    return trends.month_completeness(models.receipts_clean(raw, keep=["received_at"]), latest.receipts_latest(raw))


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of days without any purchase, scan, sign-up or export file."""
    receipts, users, tables = receipts_clean(spark, source_dir), users_clean(spark, source_dir), entity_lines(spark, source_dir)
    entries = {"purchases": receipts.select("purchase_date"), "scans": receipts.select("date_scanned"), "sign-ups": users.select("created_date")}
    files = {f"{entity.removesuffix('s')} files": lines.select("received_at") for entity, lines in tables.items()}
    return trends.coverage_gaps(entries | files)


def stray_brand_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.stray_brand_codes(items_purchased(spark, source_dir), brands_clean(spark, source_dir))


# ---- diagnostics --------------------------------------------------------------------------


def receipt_item_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.receipt_item_mismatches(receipt_lines(spark, source_dir))


def duplicate_user_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.duplicate_user_rows(users_clean(spark, source_dir))


def shared_brand_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.shared_brand_keys(brands_clean(spark, source_dir))


def brand_key_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.brand_key_clusters(brands_clean(spark, source_dir))


def approx_brand_month_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate receipts of each month and brand, from sketches stored as ``receipt_sketches``."""
    sketches = _written(spark, "receipt_sketches", diagnostics.receipt_sketches(resolve_item_brands(spark, source_dir)), source_dir)
    return diagnostics.approx_receipts(sketches, "purchase_month", "brand_code")


def approx_distinct_item_barcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.approx_distinct_item_barcodes(_items(spark, source_dir))


def scan_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.scan_lag_quantiles(receipts_clean(spark, source_dir))


def late_receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = models.receipts_clean(_raw_receipts_landed(spark, source_dir, models.RECEIPT_HEADER_FIELDS), keep=latest.LANDING_ORDER)
    return diagnostics.late_receipt_lines(typed)


# ---- streaming ------------------------------------------------------------------------------


def _receipt_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_line_stream(spark, source_dir, "receipt_docs.parquet")


def stream_ingest_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the receipt lines through the ingest and return the typed table it built."""
    return ingest.run_ingest(spark, _receipt_stream(spark, source_dir), new_run_dir(spark, "stream_ingest_receipts"))


def stream_items_purchased(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.run_flatten(spark, _receipt_stream(spark, source_dir), new_run_dir(spark, "stream_items_purchased"))


def stream_receipts_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert.run_receipts_upsert(spark, _receipt_stream(spark, source_dir), new_run_dir(spark, "stream_receipts_upsert"))


def stream_users_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    stream = read_line_stream(spark, source_dir, "user_docs.parquet")
    return upsert.run_users_upsert(spark, stream, new_run_dir(spark, "stream_users_upsert"))


def stream_top_brands_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboard_refresh.run_leaderboard_refresh(
        spark, _receipt_stream(spark, source_dir), brands_clean(spark, source_dir), new_run_dir(spark, "stream_top_brands_refresh")
    )
