"""The data-quality audit: counting checks, distributions and reconciliations.

Each check takes the typed models and returns a small DataFrame. Counting
checks on one table fold into a single aggregate pass (``scalar_checks``);
joins against other tables pre-aggregate the big side first, so a hot key
(one account holds a tenth of all receipts) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import utc_month_start, whole_days_between
from receiptlens.plans.models import models_sql
from receiptlens.operators.profiling import (
    count_where,
    distinct_count,
    distribution,
    duplicate_keys,
    not_in_count,
    value_ranges,
    with_share,
)

# Scale of the decimal amounts; ratios divide exact scaled integers once.
AMOUNT_SCALE = 4


def exact_ratio(numerator: Column, denominator: Column, scale: int = AMOUNT_SCALE) -> Column:
    """``numerator / denominator`` as the double nearest the exact quotient.

    Both sides are scaled to whole numbers first (exact below 2^53), so the one
    floating division rounds the true fraction once.
    """
    factor = F.lit(10**scale)
    num = (numerator * factor).cast("bigint").cast("double")
    den = (denominator * factor).cast("bigint").cast("double")
    return num / den


# ---- item checks -------------------------------------------------------------


def item_count_checks() -> dict[str, Column | None]:
    """Named predicates of the counting checks on items (None counts every row)."""
    return {
        "items_row_count": None,
        "items_missing_brand_keys": F.col("barcode").isNull() & F.col("brand_code").isNull(),
        "items_missing_user": F.col("user_id").isNull(),
        "items_zero_price": F.col("item_price") == 0,
        "items_missing_price": F.col("item_price").isNull(),
        "items_missing_quantity": F.col("quantity_purchased").isNull(),
    }


def receipt_count_checks() -> dict[str, Column | None]:
    """Named predicates of the counting checks on receipts."""
    return {
        "receipts_reason_without_bonus": F.col("bonus_points_earned_reason").isNotNull() & F.col("bonus_points_earned").isNull(),
        "receipts_missing_scan_date": F.col("date_scanned").isNull(),
        "receipts_missing_purchase_date": F.col("purchase_date").isNull(),
    }


def brand_count_checks() -> dict[str, Column | None]:
    """Named predicates of the counting checks on brands."""
    return {
        "brands_missing_code": F.col("brand_code").isNull(),
    }


def items_row_count(items: DataFrame) -> DataFrame:
    return count_where(items)


def items_missing_brand_keys(items: DataFrame) -> DataFrame:
    return count_where(items, item_count_checks()["items_missing_brand_keys"])


def items_distinct_barcodes(items: DataFrame) -> DataFrame:
    return distinct_count(items, "barcode")


def items_orphan_barcodes(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct item barcodes on no brand row, as ``NOT IN`` counts them."""
    return not_in_count(items, "barcode", brands, "barcode")


def items_missing_user(items: DataFrame) -> DataFrame:
    return count_where(items, item_count_checks()["items_missing_user"])


def items_distinct_users(items: DataFrame) -> DataFrame:
    return distinct_count(items, "user_id")


def items_orphan_users(items: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct purchasing users absent from the user table, as ``NOT IN`` counts them."""
    return not_in_count(items, "user_id", users, "user_id")


def items_by_user_role(items: DataFrame, users: DataFrame) -> DataFrame:
    """Item rows by buyer role; each item pairs with every user row of its id,
    orphans and NULL ids once with a NULL role.

    Items are counted per user id before the join, so the join sees one row
    per purchasing user however many items a hot account holds; the counts
    are then multiplied out over repeated user rows by summing per role.
    """
    per_user = items.groupBy("user_id").agg(F.count(F.lit(1)).alias("_items"))
    user_roles = users.filter(F.col("user_id").isNotNull()).select("user_id", "role")
    paired = per_user.join(user_roles, on="user_id", how="left")
    by_role = paired.groupBy("role").agg(F.sum("_items").cast("bigint").alias("n"))
    return with_share(by_role)


def reconcile_quantity(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Total item quantity against the receipts' header item counts."""
    return items.agg(F.lit("items_purchased").alias("source"), F.sum("quantity_purchased").cast("decimal(38,4)").alias("n_purchased")).unionByName(
        receipts.agg(F.lit("receipts_clean").alias("source"), F.sum("purchased_item_count").cast("decimal(38,4)").alias("n_purchased"))
    )


def reconcile_spend(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Sum of item prices against the receipts' header totals."""
    return items.agg(F.lit("items_purchased").alias("source"), F.sum("item_price").cast("decimal(38,4)").alias("total_spend")).unionByName(
        receipts.agg(F.lit("receipts_clean").alias("source"), F.sum("total_spent").cast("decimal(38,4)").alias("total_spend"))
    )


def items_value_ranges(items: DataFrame) -> DataFrame:
    return value_ranges(
        items,
        {"quantity_purchased": ("min_items_purchased", "max_items_purchased"), "item_price": ("min_item_price", "max_item_price")},
    ).select("min_items_purchased", "max_items_purchased", "min_item_price", "max_item_price")


def items_zero_price(items: DataFrame) -> DataFrame:
    return count_where(items, item_count_checks()["items_zero_price"])


def items_missing_price(items: DataFrame) -> DataFrame:
    return count_where(items, item_count_checks()["items_missing_price"])


def items_missing_quantity(items: DataFrame) -> DataFrame:
    return count_where(items, item_count_checks()["items_missing_quantity"])


# ---- receipt checks ------------------------------------------------------------


def receipts_reason_without_bonus(receipts: DataFrame) -> DataFrame:
    return count_where(receipts, receipt_count_checks()["receipts_reason_without_bonus"])


def receipts_award_null_patterns(receipts: DataFrame) -> DataFrame:
    """Receipts by whether the award date and the bonus points are missing.

    The second flag keeps its historical name although it tests the bonus points.
    """
    return distribution(
        receipts,
        [
            F.col("points_awarded_date").isNull().alias("null_points_awarded_date"),
            F.col("bonus_points_earned").isNull().alias("null_points_earned_date"),
        ],
        share=False,
    )


def receipts_missing_scan_date(receipts: DataFrame) -> DataFrame:
    return count_where(receipts, receipt_count_checks()["receipts_missing_scan_date"])


def receipts_missing_purchase_date(receipts: DataFrame) -> DataFrame:
    return count_where(receipts, receipt_count_checks()["receipts_missing_purchase_date"])


def receipts_scan_lag(receipts: DataFrame) -> DataFrame:
    """Histogram of whole 24-hour days from purchase to scan, where the two differ."""
    kept = receipts.filter(F.col("date_scanned") != F.col("purchase_date"))
    return distribution(kept, [whole_days_between("date_scanned", "purchase_date").alias("lag_days")]).orderBy("lag_days")


def receipts_duplicate_ids(receipts: DataFrame) -> DataFrame:
    return duplicate_keys(receipts, "receipt_id")


def receipts_bonus_range(receipts: DataFrame) -> DataFrame:
    """Least and greatest bonus, compared as text (code-point order)."""
    return value_ranges(receipts, {"bonus_points_earned": ("min_bonus", "max_bonus")})


def receipts_monthly_summary(receipts: DataFrame) -> DataFrame:
    """Monthly receipt totals; per-receipt ratios divide by all rows of the month."""
    monthly = receipts.groupBy(utc_month_start("purchase_date").alias("purchase_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_receipts"),
        F.sum("purchased_item_count").cast("decimal(38,4)").alias("total_purchased_items"),
        F.sum("total_spent").cast("decimal(38,4)").alias("total_spend"),
    )
    items, spend, n = F.col("total_purchased_items"), F.col("total_spend"), F.col("n_receipts")
    return monthly.select(
        "purchase_month",
        "n_receipts",
        "total_purchased_items",
        "total_spend",
        F.when(items > 0, exact_ratio(spend, items)).otherwise(F.lit(0.0)).alias("avg_spend_per_item"),
        exact_ratio(items, n).alias("avg_items_per_receipt"),
        exact_ratio(spend, n).alias("avg_spend_per_receipt"),
    ).orderBy(F.col("purchase_month").asc_nulls_last())


# ---- brand checks ----------------------------------------------------------------


def brands_key_cardinality(brands: DataFrame) -> DataFrame:
    return brands.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("_id").cast("bigint").alias("n_ids"),
        F.count_distinct("barcode").cast("bigint").alias("n_barcodes"),
    )


def brands_missing_code(brands: DataFrame) -> DataFrame:
    return count_where(brands, brand_count_checks()["brands_missing_code"])


def brands_test_share(brands: DataFrame) -> DataFrame:
    """Brand rows by whether the name contains 'test' in any case."""
    return distribution(brands, [F.col("name").ilike("%test%").alias("is_test_brand")])


# ---- user checks -----------------------------------------------------------------


def users_by_state(users: DataFrame) -> DataFrame:
    return distribution(users, [F.col("state")])


def users_by_active(users: DataFrame) -> DataFrame:
    return distribution(users, [F.col("active")], share=False)


def users_by_role(users: DataFrame) -> DataFrame:
    return distribution(users, [F.col("role")])


def users_signups_by_month(users: DataFrame) -> DataFrame:
    return distribution(users, [utc_month_start("created_date").alias("created_month")], share=False).orderBy(
        F.col("created_month").asc_nulls_last()
    )


def users_logins_by_month(users: DataFrame) -> DataFrame:
    return distribution(users, [utc_month_start("last_login").alias("login_month")]).orderBy(F.col("login_month").asc_nulls_last())


# ---- all counting checks as one findings table ------------------------------------

SCALAR_CHECK_ORDER = (
    "items_row_count",
    "items_missing_brand_keys",
    "items_distinct_barcodes",
    "items_orphan_barcodes",
    "items_missing_user",
    "items_distinct_users",
    "items_orphan_users",
    "items_zero_price",
    "items_missing_price",
    "items_missing_quantity",
    "receipts_reason_without_bonus",
    "receipts_missing_scan_date",
    "receipts_missing_purchase_date",
    "brands_missing_code",
)


def _as_rows(one_row: DataFrame) -> DataFrame:
    """A one-row frame of bigint counts to ``(check_name, n)`` rows, in column order."""
    pairs = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("n")) for c in one_row.columns]
    return one_row.select(F.explode(F.array(*pairs)).alias("_r")).select("_r.*")


def scalar_checks(items: DataFrame, receipts: DataFrame, brands: DataFrame, users: DataFrame) -> DataFrame:
    """The fourteen counting checks as ``(check_name, n)`` rows, in one pass per table.

    Every input row becomes tagged facts: item barcodes and user ids as child
    keys, brand barcodes and user ids as parent keys, and one fact per row
    carrying the row's predicate flags. One grouped aggregate on
    ``(kind, key)`` (combined map-side, so a hot key or the per-row facts
    cost one row per task) yields per-key presence and the flag sums; one
    final fold turns them into the distinct counts, the ``NOT IN`` orphan
    counts and the row counts. No table is read twice and nothing is joined.
    """
    flags = {**item_count_checks(), **receipt_count_checks(), **brand_count_checks()}
    names = list(flags)

    def facts(df: DataFrame, kind: str, key, child: bool, parent: bool, own: dict) -> Column:
        values = [
            (F.lit(1) if own[n] is None else F.coalesce(own[n], F.lit(False)).cast("int")) if n in own else F.lit(0)
            for n in names
        ]
        return F.struct(
            F.lit(kind).alias("kind"),
            (key if key is not None else F.lit(None)).cast("string").alias("key"),
            F.lit(child).alias("child"),
            F.lit(parent).alias("parent"),
            *[v.alias(n) for v, n in zip(values, names)],
        )

    item_flags = item_count_checks()
    tagged = (
        items.select(
            F.explode(
                F.array(
                    facts(items, "barcode", F.col("barcode"), True, False, {}),
                    facts(items, "user", F.col("user_id"), True, False, {}),
                    facts(items, "row", None, False, False, item_flags),
                )
            ).alias("_f")
        )
        .unionByName(brands.select(F.explode(F.array(
            facts(brands, "barcode", F.col("barcode"), False, True, {}),
            facts(brands, "row", None, False, False, brand_count_checks()),
        )).alias("_f")))
        .unionByName(users.select(facts(users, "user", F.col("user_id"), False, True, {}).alias("_f")))
        .unionByName(receipts.select(facts(receipts, "row", None, False, False, receipt_count_checks()).alias("_f")))
        .select("_f.*")
    )
    per_key = tagged.groupBy("kind", "key").agg(
        F.max("child").alias("child"), F.max("parent").alias("parent"), *[F.sum(n).alias(n) for n in names]
    )

    def distinct_children(kind: str) -> Column:
        return F.count_if((F.col("kind") == kind) & F.col("key").isNotNull() & F.col("child"))

    def orphans(kind: str) -> Column:
        parent_null = F.max((F.col("kind") == kind) & F.col("key").isNull() & F.col("parent"))
        missing = F.count_if((F.col("kind") == kind) & F.col("key").isNotNull() & F.col("child") & ~F.col("parent"))
        return F.when(F.coalesce(parent_null, F.lit(False)), F.lit(0)).otherwise(missing)

    def row_sum(n: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == "row", F.col(n))), F.lit(0))

    computed = {
        "items_distinct_barcodes": distinct_children("barcode"),
        "items_orphan_barcodes": orphans("barcode"),
        "items_distinct_users": distinct_children("user"),
        "items_orphan_users": orphans("user"),
    }
    one_row = per_key.agg(
        *[(computed[c] if c in computed else row_sum(c)).cast("bigint").alias(c) for c in SCALAR_CHECK_ORDER]
    )
    return _as_rows(one_row)


# ---- reference SQL (DuckDB), stating the same rules independently of Spark ----


def _count_sql(table: str, where: str | None = None) -> str:
    cond = f" WHERE {where}" if where else ""
    return models_sql(f"SELECT CAST(count(*) AS BIGINT) AS n FROM {table}{cond}")


def _share_sql(group: str, table: str, name: str, order: bool = False, share: bool = True) -> str:
    pct = ", CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct" if share else ""
    tail = f" ORDER BY {name} ASC NULLS LAST" if order else ""
    return models_sql(f"SELECT {group} AS {name}, CAST(count(*) AS BIGINT) AS n{pct} FROM {table} GROUP BY 1{tail}")


def _ratio_sql(num: str, den: str) -> str:
    return f"CAST(CAST({num} * 10000 AS BIGINT) AS DOUBLE) / CAST(CAST({den} * 10000 AS BIGINT) AS DOUBLE)"


ITEMS_ROW_COUNT_SQL = _count_sql("items_purchased")
ITEMS_MISSING_BRAND_KEYS_SQL = _count_sql("items_purchased", "barcode IS NULL AND brand_code IS NULL")
ITEMS_DISTINCT_BARCODES_SQL = models_sql("SELECT CAST(count(DISTINCT barcode) AS BIGINT) AS n FROM items_purchased")
ITEMS_ORPHAN_BARCODES_SQL = models_sql(
    "SELECT CAST(count(DISTINCT barcode) AS BIGINT) AS n FROM items_purchased WHERE barcode NOT IN (SELECT barcode FROM brands_clean)"
)
ITEMS_MISSING_USER_SQL = _count_sql("items_purchased", "user_id IS NULL")
ITEMS_DISTINCT_USERS_SQL = models_sql("SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n FROM items_purchased")
ITEMS_ORPHAN_USERS_SQL = models_sql(
    "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n FROM items_purchased WHERE user_id NOT IN (SELECT user_id FROM users_clean)"
)
ITEMS_BY_USER_ROLE_SQL = models_sql(
    "SELECT u.role, CAST(count(*) AS BIGINT) AS n, CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct "
    "FROM items_purchased i LEFT JOIN users_clean u ON i.user_id = u.user_id GROUP BY u.role"
)
RECONCILE_QUANTITY_SQL = models_sql(
    "SELECT 'items_purchased' AS source, CAST(sum(quantity_purchased) AS DECIMAL(38,4)) AS n_purchased FROM items_purchased "
    "UNION ALL SELECT 'receipts_clean', CAST(sum(purchased_item_count) AS DECIMAL(38,4)) FROM receipts_clean"
)
RECONCILE_SPEND_SQL = models_sql(
    "SELECT 'items_purchased' AS source, CAST(sum(item_price) AS DECIMAL(38,4)) AS total_spend FROM items_purchased "
    "UNION ALL SELECT 'receipts_clean', CAST(sum(total_spent) AS DECIMAL(38,4)) FROM receipts_clean"
)
ITEMS_VALUE_RANGES_SQL = models_sql(
    "SELECT min(quantity_purchased) AS min_items_purchased, max(quantity_purchased) AS max_items_purchased, "
    "min(item_price) AS min_item_price, max(item_price) AS max_item_price FROM items_purchased"
)
ITEMS_ZERO_PRICE_SQL = _count_sql("items_purchased", "item_price = 0")
ITEMS_MISSING_PRICE_SQL = _count_sql("items_purchased", "item_price IS NULL")
ITEMS_MISSING_QUANTITY_SQL = _count_sql("items_purchased", "quantity_purchased IS NULL")
RECEIPTS_REASON_WITHOUT_BONUS_SQL = _count_sql("receipts_clean", "bonus_points_earned_reason IS NOT NULL AND bonus_points_earned IS NULL")
RECEIPTS_AWARD_NULL_PATTERNS_SQL = models_sql(
    "SELECT points_awarded_date IS NULL AS null_points_awarded_date, bonus_points_earned IS NULL AS null_points_earned_date, "
    "CAST(count(*) AS BIGINT) AS n FROM receipts_clean GROUP BY 1, 2"
)
RECEIPTS_MISSING_SCAN_DATE_SQL = _count_sql("receipts_clean", "date_scanned IS NULL")
RECEIPTS_MISSING_PURCHASE_DATE_SQL = _count_sql("receipts_clean", "purchase_date IS NULL")
RECEIPTS_SCAN_LAG_SQL = models_sql(
    "SELECT CAST(trunc((epoch_us(date_scanned) - epoch_us(purchase_date)) / 86400000000.0) AS BIGINT) AS lag_days, "
    "CAST(count(*) AS BIGINT) AS n, CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct "
    "FROM receipts_clean WHERE date_scanned <> purchase_date GROUP BY 1 ORDER BY 1"
)
RECEIPTS_DUPLICATE_IDS_SQL = models_sql(
    "SELECT receipt_id, CAST(count(*) AS BIGINT) AS n FROM receipts_clean GROUP BY receipt_id HAVING count(*) > 1"
)
RECEIPTS_BONUS_RANGE_SQL = models_sql("SELECT min(bonus_points_earned) AS min_bonus, max(bonus_points_earned) AS max_bonus FROM receipts_clean")
RECEIPTS_MONTHLY_SUMMARY_SQL = models_sql(
    "SELECT purchase_month, n_receipts, total_purchased_items, total_spend, "
    f"CASE WHEN total_purchased_items > 0 THEN {_ratio_sql('total_spend', 'total_purchased_items')} ELSE 0.0 END AS avg_spend_per_item, "
    f"{_ratio_sql('total_purchased_items', 'n_receipts')} AS avg_items_per_receipt, "
    f"{_ratio_sql('total_spend', 'n_receipts')} AS avg_spend_per_receipt "
    "FROM (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, CAST(count(*) AS BIGINT) AS n_receipts, "
    "CAST(sum(purchased_item_count) AS DECIMAL(38,4)) AS total_purchased_items, CAST(sum(total_spent) AS DECIMAL(38,4)) AS total_spend "
    "FROM receipts_clean GROUP BY 1) ORDER BY purchase_month ASC NULLS LAST"
)
BRANDS_KEY_CARDINALITY_SQL = models_sql(
    "SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT _id) AS BIGINT) AS n_ids, "
    "CAST(count(DISTINCT barcode) AS BIGINT) AS n_barcodes FROM brands_clean"
)
BRANDS_MISSING_CODE_SQL = _count_sql("brands_clean", "brand_code IS NULL")
BRANDS_TEST_SHARE_SQL = _share_sql("name ILIKE '%test%'", "brands_clean", "is_test_brand")
USERS_BY_STATE_SQL = _share_sql("state", "users_clean", "state")
USERS_BY_ACTIVE_SQL = _share_sql("active", "users_clean", "active", share=False)
USERS_BY_ROLE_SQL = _share_sql("role", "users_clean", "role")
USERS_SIGNUPS_BY_MONTH_SQL = _share_sql(
    "CAST(date_trunc('month', created_date) AS DATE)", "users_clean", "created_month", order=True, share=False
)
USERS_LOGINS_BY_MONTH_SQL = _share_sql("CAST(date_trunc('month', last_login) AS DATE)", "users_clean", "login_month", order=True)


def _checks_sql() -> str:
    def strip(sql: str) -> str:
        return sql[sql.index("\nSELECT") + 1 :] if "\nSELECT" in sql else sql

    parts = []
    for name in SCALAR_CHECK_ORDER:
        body = strip(globals()[f"{name.upper()}_SQL"])
        parts.append(f"SELECT '{name}' AS check_name, n FROM ({body})")
    return models_sql(" UNION ALL ".join(parts))


QUALITY_SCALAR_CHECKS_SQL = _checks_sql()
