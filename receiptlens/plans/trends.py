"""How brands, buyers and the data itself develop over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.functions import utc_month_start
from receiptlens.plans.latest import LATEST_CTES_SQL
from receiptlens.plans.leaderboard import UNMATCHED, resolution_sql
from receiptlens.plans.models import models_sql


def _utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _months(month: Column | str) -> Column:
    """Months since year 0 of a date, so that neighbouring months differ by 1."""
    return F.year(month) * 12 + F.month(month)


def brand_buyers_by_month(resolved: DataFrame) -> DataFrame:
    """Per month and brand: buyers who are new to it, bought it the month before too, or came back after a pause.

    Items shrink to one row per buyer, brand and month before anything is put
    in order, so an account with very many items weighs no more than others.
    """
    bought = (
        resolved.filter(F.col("user_id").isNotNull() & F.col("purchase_date").isNotNull() & (F.col("resolved_brand_code") != UNMATCHED))
        .select("user_id", F.col("resolved_brand_code").alias("brand_code"), utc_month_start("purchase_date").alias("purchase_month"))
        .distinct()
    )
    before = F.lag("purchase_month").over(Window.partitionBy("user_id", "brand_code").orderBy("purchase_month"))
    pause = _months("purchase_month") - _months("before")
    return bought.withColumn("before", before).groupBy("purchase_month", "brand_code").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(pause == 1).alias("n_retained"),
        F.count_if(pause > 1).alias("n_returned"),
    )


def month_completeness(versions: DataFrame, latest_receipts: DataFrame) -> DataFrame:
    """How much of each purchase month's receipts had landed after each further month.

    ``versions`` are all typed receipts with ``received_at``; a receipt lands
    with the first of them and belongs to the month that its latest version
    names. Late months show a share below 1 until their stragglers are in.
    """
    landed = versions.filter(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(F.min("received_at").alias("landed"))
    dated = latest_receipts.filter(F.col("purchase_date").isNotNull()).select("receipt_id", utc_month_start("purchase_date").alias("purchase_month"))
    after = (_months(utc_month_start("landed")) - _months("purchase_month")).cast("int")
    counts = dated.join(landed, "receipt_id").groupBy("purchase_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("n_landed"))
    month = Window.partitionBy("purchase_month")
    so_far = counts.withColumn("n_so_far", F.sum("n_landed").over(month.orderBy("months_after")))
    return so_far.withColumn("completeness", F.col("n_so_far") / F.sum("n_landed").over(month))


def coverage_gaps(series: dict[str, DataFrame]) -> DataFrame:
    """Unbroken stretches of UTC days without an entry, between the first and the last day of each series.

    Each series is a one-column frame of timestamps. It shrinks to its distinct
    days first, so a window holds as many rows as a series has days.
    """
    days = None
    for name, times in series.items():
        own = times.select(F.lit(name).alias("series"), _utc_day(times.columns[0]).alias("day")).filter("day IS NOT NULL").distinct()
        days = own if days is None else days.union(own)
    following = F.lead("day").over(Window.partitionBy("series").orderBy("day"))
    return (
        days.select("series", F.date_add("day", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
        .withColumn("n_days", F.date_diff("last_day", "first_day") + 1)
        .filter("n_days > 0")
    )


def stray_brand_codes(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Brand codes on items that the catalogue lacks, and the catalogue code that differs only in case or outer spaces.

    Items are added up per code first; codes then meet the catalogue, not items.
    """
    # What Unicode counts as white space, at either end.
    plain = F.lower(F.regexp_replace("brand_code", r"(?U)^\s+|\s+$", ""))
    catalogue = brands.filter(F.col("brand_code").isNotNull()).select("brand_code").distinct()
    used = items.filter(F.col("brand_code").isNotNull()).groupBy("brand_code").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.sum("item_price").cast("decimal(38,4)").alias("total_spend"),
    )
    stray = used.join(catalogue, "brand_code", "left_anti").withColumn("plain", plain)
    alike = catalogue.withColumn("plain", plain).filter("plain != ''").groupBy("plain").agg(
        F.count(F.lit(1)).alias("n_alike"), F.min("brand_code").alias("code")
    )
    return stray.join(alike, "plain", "left").select(
        "brand_code",
        F.when(F.col("n_alike") == 1, F.col("code")).alias("catalogue_code"),
        F.coalesce("n_alike", F.lit(0)).alias("n_candidates"),
        "n_items",
        "n_receipts",
        "total_spend",
    )


# ---- reference SQL (DuckDB) ----

BRAND_BUYERS_BY_MONTH_SQL = resolution_sql(
    """,
bought AS (SELECT DISTINCT user_id, resolved_brand_code AS brand_code, CAST(date_trunc('month', purchase_date) AS DATE) AS m FROM resolved
           WHERE user_id IS NOT NULL AND purchase_date IS NOT NULL AND resolved_brand_code <> 'no matching brand'),
kinds AS (SELECT *, EXISTS (SELECT 1 FROM bought e WHERE e.user_id = b.user_id AND e.brand_code = b.brand_code AND e.m < b.m) AS earlier,
                 EXISTS (SELECT 1 FROM bought e WHERE e.user_id = b.user_id AND e.brand_code = b.brand_code
                         AND e.m = b.m - INTERVAL 1 MONTH) AS just_before FROM bought b)
SELECT m AS purchase_month, brand_code, count(*) AS n_buyers, count(*) FILTER (WHERE NOT earlier) AS n_new,
       count(*) FILTER (WHERE just_before) AS n_retained, count(*) FILTER (WHERE earlier AND NOT just_before) AS n_returned
FROM kinds GROUP BY 1, 2"""
)

MONTH_COMPLETENESS_SQL = models_sql(
    LATEST_CTES_SQL
    + """,
landed AS (SELECT receipt_id, date_trunc('month', min(received_at)) AS landing FROM receipts_clean GROUP BY 1),
counts AS (SELECT CAST(date_trunc('month', v.purchase_date) AS DATE) AS purchase_month,
                  CAST(date_diff('month', date_trunc('month', v.purchase_date), l.landing) AS INTEGER) AS months_after, count(*) AS n_landed
           FROM receipt_versions v JOIN landed l USING (receipt_id) WHERE version_rank = 1 AND v.purchase_date IS NOT NULL GROUP BY 1, 2)
SELECT c.purchase_month, c.months_after, c.n_landed, CAST(sum(e.n_landed) AS BIGINT) AS n_so_far,
       CAST(sum(e.n_landed) AS DOUBLE) / (SELECT sum(n_landed) FROM counts t WHERE t.purchase_month = c.purchase_month) AS completeness
FROM counts c JOIN counts e ON e.purchase_month = c.purchase_month AND e.months_after <= c.months_after GROUP BY 1, 2, 3"""
)

COVERAGE_GAPS_SQL = models_sql(
    """,
days AS (SELECT DISTINCT series, CAST(t AS DATE) AS day FROM (
  SELECT 'purchases' AS series, purchase_date AS t FROM receipts_clean UNION ALL SELECT 'scans', date_scanned FROM receipts_clean
  UNION ALL SELECT 'sign-ups', created_date FROM users_clean
  UNION ALL SELECT 'receipt files', CAST(received_at AS TIMESTAMP) FROM receipt_docs
  UNION ALL SELECT 'user files', CAST(received_at AS TIMESTAMP) FROM user_docs
  UNION ALL SELECT 'brand files', CAST(received_at AS TIMESTAMP) FROM brand_docs) WHERE t IS NOT NULL),
spans AS (SELECT series, min(day) AS first, max(day) AS last FROM days GROUP BY 1),
missing AS (SELECT series, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans EXCEPT SELECT series, day FROM days),
runs AS (SELECT series, day, day - CAST(row_number() OVER (PARTITION BY series ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT series, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days FROM runs GROUP BY series, run"""
)

STRAY_BRAND_CODES_SQL = models_sql(
    r""",
catalogue AS (SELECT DISTINCT brand_code AS code, lower(regexp_replace(brand_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain
              FROM brands_clean WHERE brand_code IS NOT NULL),
stray AS (SELECT brand_code, count(*) AS n_items, count(DISTINCT receipt_id) AS n_receipts, CAST(sum(item_price) AS DECIMAL(38,4)) AS total_spend
          FROM items_purchased WHERE brand_code IS NOT NULL AND brand_code NOT IN (SELECT code FROM catalogue) GROUP BY 1)
SELECT s.brand_code, CASE WHEN count(c.code) = 1 THEN min(c.code) END AS catalogue_code, count(c.code) AS n_candidates,
       s.n_items, s.n_receipts, s.total_spend
FROM stray s LEFT JOIN catalogue c ON c.plain <> '' AND c.plain = lower(regexp_replace(s.brand_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
GROUP BY ALL"""
)
