"""Brand resolution and the monthly multi-metric brand leaderboard.

Items name their brand poorly: many carry no brand code, barcodes repeat
across brand rows and manufacturer ids are shared. Each item therefore takes
the first of: its own brand code, the brand of a barcode found on exactly one
brand row, the brand of a manufacturer (partner) id found on exactly one brand
row, else ``'no matching brand'``. Brands are then measured per purchase month
and ranked four ways; the top five of each ranking form the leaderboard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.functions import utc_month_start
from receiptlens.operators.lookups import MAX_BROADCAST_ROWS, left_join_unique, unique_key_lookup
from receiptlens.operators.ranking import descending, number_rows, number_rows_by_range, pivot_ranks
from receiptlens.plans.models import models_sql, with_cpg_id
from receiptlens.session import ensure_checkpoint_dir, written_once

UNMATCHED = "no matching brand"

RECEIPTS_SCANNED = "Receipts Scanned"
AVERAGE_ITEM_SPEND = "Average Item Spend"
TOTAL_SPEND = "Total Spend"
ITEMS_PURCHASED = "Items Purchased"

METRIC_COLUMNS = ("purchase_month", "brand_code", "receipts_scanned", "avg_spend", "total_spend", "items_purchased")
RANKED_COLUMNS = (*METRIC_COLUMNS, "metric", "rank")
LEADERBOARD_COLUMNS = ("purchase_month", "metric", *[f"rank_{i}_brand" for i in range(1, 6)])

# Scale of the item price decimal; sums are exact multiples of 10^-PRICE_SCALE.
PRICE_SCALE = 4


def brand_key_lookups(brands: DataFrame) -> DataFrame:
    """``(kind, key, brand_code)`` for barcodes (kind ``barcode``) and manufacturer
    ids (kind ``cpg_id``) found on exactly one brand row, in one pass over brands.
    """
    keys = F.array(
        F.struct(F.lit("barcode").alias("kind"), F.col("barcode").alias("key"), F.col("brand_code")),
        F.struct(F.lit("cpg_id").alias("kind"), F.col("cpg_id").alias("key"), F.col("brand_code")),
    )
    keyed = with_cpg_id(brands).select(F.explode(keys).alias("_k")).select("_k.*")
    return unique_key_lookup(keyed, ["kind", "key"], "brand_code")


def _barcode_part(lookups: DataFrame) -> DataFrame:
    return lookups.filter(F.col("kind") == "barcode").select(F.col("key").alias("barcode"), "brand_code")


def _partner_part(lookups: DataFrame) -> DataFrame:
    return lookups.filter(F.col("kind") == "cpg_id").select("brand_code", F.col("key").alias("cpg_id"))


def unique_barcode_lookup(brands: DataFrame) -> DataFrame:
    """``(barcode, brand_code)`` for barcodes on exactly one brand row."""
    return _barcode_part(brand_key_lookups(brands))


def unique_partner_lookup(brands: DataFrame) -> DataFrame:
    """``(brand_code, cpg_id)`` for manufacturer ids on exactly one brand row."""
    return _partner_part(brand_key_lookups(brands))


def resolve_item_brands(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Items with ``b1_brand_code`` (barcode), ``b2_brand_code`` (partner id) and
    ``resolved_brand_code``; the item row count is unchanged.

    Keys match as exact text and NULL never matches. A lookup match whose code
    is NULL falls through to the next key; an empty-string code is a value.
    Both lookups are one keyed aggregate over the brands, and each is broadcast
    if a count finds it small enough. The count and both joins read them from a
    stored table, as parsing the brands again costs far more than reading it. A
    shuffled join needs the items several times, so they are stored for it too.
    """
    lookups = written_once(brand_key_lookups(brands), "brand-lookups")
    sizes = dict(lookups.groupBy("kind").count().collect())
    small = {kind: sizes.get(kind, 0) <= MAX_BROADCAST_ROWS for kind in ("barcode", "cpg_id")}
    if not all(small.values()):
        items = written_once(items, "items")
    by_barcode = left_join_unique(
        items, "barcode", lookups, "key", [("brand_code", "b1_brand_code")], broadcast=small["barcode"], kind=("kind", "barcode")
    )
    by_partner = left_join_unique(
        by_barcode,
        "rewards_product_partner_id",
        lookups,
        "key",
        [("brand_code", "b2_brand_code")],
        broadcast=small["cpg_id"],
        kind=("kind", "cpg_id"),
        count_keys_in=items,
    )
    return with_resolved_code(by_partner)


def with_resolved_code(items: DataFrame) -> DataFrame:
    """Adds ``resolved_brand_code``: own code, else barcode brand, else partner brand, else unmatched."""
    return items.withColumn("resolved_brand_code", F.coalesce("brand_code", "b1_brand_code", "b2_brand_code", F.lit(UNMATCHED)))


def resolve_with_lookups(
    items: DataFrame, barcode_lookup: DataFrame, partner_lookup: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """``resolve_item_brands`` with lookups built beforehand (for example once per stream)."""
    by_barcode = left_join_unique(items, "barcode", barcode_lookup, "barcode", [("brand_code", "b1_brand_code")], broadcast=broadcast)
    by_partner = left_join_unique(
        by_barcode, "rewards_product_partner_id", partner_lookup, "cpg_id", [("brand_code", "b2_brand_code")], broadcast=broadcast
    )
    return with_resolved_code(by_partner)


def exact_mean(total: Column, count: Column, scale: int = PRICE_SCALE) -> Column:
    """Mean of decimals as a double with exact ties.

    The decimal sum is scaled to a whole number and divided once by the scaled
    count; both are exact doubles below 2^53, so two groups with the same mean
    as a fraction get the same double, whatever its decimal expansion.
    """
    factor = 10**scale
    numerator = (total * F.lit(factor)).cast("bigint").cast("double")
    denominator = (count * F.lit(factor)).cast("double")
    return F.when(count > 0, numerator / denominator)


def brand_metrics_by_month(resolved: DataFrame) -> DataFrame:
    """Per UTC purchase month and resolved brand: distinct receipts, mean and total
    item price, and quantity bought. The unmatched bucket and the NULL month are
    kept; nothing is filtered.
    """
    grouped = resolved.groupBy(
        utc_month_start("purchase_date").alias("purchase_month"),
        F.col("resolved_brand_code").alias("brand_code"),
    ).agg(
        F.count_distinct("receipt_id").cast("bigint").alias("receipts_scanned"),
        F.sum("item_price").alias("spend"),
        F.count("item_price").alias("priced"),
        F.sum("quantity_purchased").cast("bigint").alias("items_purchased"),
    )
    return metrics_from_sums(grouped)


def metrics_from_sums(grouped: DataFrame) -> DataFrame:
    """Metrics of each month and brand from its receipts, ``spend``, number of ``priced`` items and quantity."""
    return grouped.select(
        "purchase_month",
        "brand_code",
        "receipts_scanned",
        exact_mean(F.col("spend"), F.col("priced")).alias("avg_spend"),
        F.col("spend").cast("decimal(38,4)").alias("total_spend"),
        "items_purchased",
    )


def brand_month_share(resolved: DataFrame) -> DataFrame:
    """Each resolved brand's share of its month's item spend and receipts.

    The unmatched bucket is a brand here, so the spend shares of a month sum to
    1 and show how much of the month the leaderboard's matched brands cover.
    A receipt naming several brands counts toward each, so receipt shares need
    not sum to 1. One pass over grouping sets yields brand rows and month rows
    together (the grouping id tells a month row from a NULL month); a window
    per month hands each brand row its month's totals, so the items are read
    once and nothing is joined.
    """
    month_of, brand_of = F.col("purchase_month"), F.col("brand_code")
    keyed = resolved.select(
        utc_month_start("purchase_date").alias("purchase_month"), F.col("resolved_brand_code").alias("brand_code"), "item_price", "receipt_id"
    )
    levels = (
        keyed.groupingSets([[month_of, brand_of], [month_of]], month_of, brand_of)
        .agg(
            F.sum("item_price").cast("decimal(38,4)").alias("total_spend"),
            F.count_distinct("receipt_id").cast("bigint").alias("receipts_scanned"),
            F.grouping_id().alias("_level"),
        )
    )
    month = Window.partitionBy("purchase_month")
    with_totals = levels.select(
        "*",
        F.max(F.when(F.col("_level") == 1, F.col("total_spend"))).over(month).alias("_month_spend"),
        F.max(F.when(F.col("_level") == 1, F.col("receipts_scanned"))).over(month).alias("_month_receipts"),
    )
    spend, month_spend = F.col("total_spend"), F.col("_month_spend")
    return with_totals.filter(F.col("_level") == 0).select(
        "purchase_month",
        "brand_code",
        "total_spend",
        F.when(month_spend != 0, exact_ratio(spend, month_spend)).alias("spend_share"),
        "receipts_scanned",
        F.when(F.col("_month_receipts") > 0, F.col("receipts_scanned") / F.col("_month_receipts")).alias("receipt_share"),
    )


def resolution_conflicts(resolved: DataFrame) -> DataFrame:
    """Items whose own brand code, barcode's brand and partner's brand disagree, counted by pair of codes.

    Codes are compared as exact text and NULL never disagrees. An item counts
    once for each pair of sources in conflict.
    """
    codes = (("own code", "brand_code"), ("barcode", "b1_brand_code"), ("partner id", "b2_brand_code"))
    pairs = [
        F.struct(
            F.lit(first).alias("first_source"),
            F.col(first_code).alias("first_code"),
            F.lit(second).alias("second_source"),
            F.col(second_code).alias("second_code"),
        )
        for i, (first, first_code) in enumerate(codes)
        for second, second_code in codes[i + 1 :]
    ]
    pair = resolved.select(F.inline(F.array(*pairs))).filter("first_code != second_code")
    return pair.groupBy("first_source", "first_code", "second_source", "second_code").agg(F.count(F.lit(1)).alias("n_items"))


def exact_ratio(numerator: Column, denominator: Column, scale: int = PRICE_SCALE) -> Column:
    """``numerator / denominator`` of two decimals as the double nearest the exact quotient."""
    factor = F.lit(10**scale)
    return (numerator * factor).cast("bigint").cast("double") / (denominator * factor).cast("bigint").cast("double")


def matched(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("brand_code") != F.lit(UNMATCHED))


def rank_brands(metrics: DataFrame, label: str, score: str, nulls_first: bool = True) -> DataFrame:
    """Matched brands numbered within each purchase month by ``score`` descending,
    ties by brand code in code-point order, labelled ``label``. All rows kept.

    The metrics are stored once and numbered by ranges, so neither a month
    with very many brands nor the items behind them are processed twice.
    """
    ensure_checkpoint_dir(metrics.sparkSession)
    rows = matched(metrics).withColumn("metric", F.lit(label)).checkpoint()
    order = [descending(score, nulls_first), F.col("brand_code").asc()]
    return number_rows_by_range(rows, "purchase_month", order).select(*RANKED_COLUMNS)


def metric_orders(items_metric: str = "total_spend") -> dict[str, str]:
    """Label -> metric column each ranking orders by.

    By default ``Items Purchased`` orders by total spend; pass
    ``items_metric='items_purchased'`` to rank it by quantity.
    """
    return {
        RECEIPTS_SCANNED: "receipts_scanned",
        AVERAGE_ITEM_SPEND: "avg_spend",
        TOTAL_SPEND: "total_spend",
        ITEMS_PURCHASED: items_metric,
    }


def top_brands_long(metrics: DataFrame, k: int = 5, items_metric: str = "total_spend", nulls_first: bool = True) -> DataFrame:
    """Top ``k`` matched brands per purchase month for all four rankings, stacked.

    The metric rows are unpivoted once into four labelled copies and numbered
    by one window on ``(purchase_month, metric)``. Each copy carries its score
    in a slot of its own type (whole counts, double mean, exact decimal
    total), so no score is widened to another type before ordering. With the
    ``rank <= k`` filter the window becomes a top-k that keeps k rows per group
    on each side of the shuffle.
    """
    orders = metric_orders(items_metric)
    slot = {"receipts_scanned": "_whole", "items_purchased": "_whole", "avg_spend": "_mean", "total_spend": "_exact"}
    copies = []
    for label, score in orders.items():
        copies.append(
            F.struct(
                F.lit(label).alias("metric"),
                *[
                    (F.col(score) if slot[score] == s else F.lit(None)).cast(t).alias(s)
                    for s, t in (("_whole", "bigint"), ("_mean", "double"), ("_exact", "decimal(38,4)"))
                ],
            )
        )
    unpivoted = matched(metrics).select(*METRIC_COLUMNS, F.explode(F.array(*copies)).alias("_m")).select(
        *METRIC_COLUMNS, "_m.*"
    )
    ranked = number_rows(
        unpivoted,
        ["purchase_month", "metric"],
        [descending("_whole", nulls_first), descending("_mean", nulls_first), descending("_exact", nulls_first), F.col("brand_code").asc()],
    )
    return ranked.filter(F.col("rank") <= k).select(*RANKED_COLUMNS)


def top_brands_by_month(metrics: DataFrame, k: int = 5, items_metric: str = "total_spend", nulls_first: bool = True) -> DataFrame:
    """One row per purchase month and metric with the top ``k`` brand codes as
    ``rank_1_brand`` .. ``rank_k_brand``, ordered by month (NULL last), then metric.
    """
    long = top_brands_long(metrics, k, items_metric, nulls_first)
    return pivot_ranks_frame(long, k).orderBy(F.col("purchase_month").asc_nulls_last(), F.col("metric").asc())


def pivot_ranks_frame(long: DataFrame, k: int = 5) -> DataFrame:
    """Stacked top-k rows to one row per month and metric with rank columns."""
    return pivot_ranks(long, ["purchase_month", "metric"], "rank", "brand_code", k).select(
        "purchase_month", "metric", *[f"rank_{i}_brand" for i in range(1, k + 1)]
    )


def leaderboard(items: DataFrame, brands: DataFrame, corrected: bool = False, k: int = 5) -> DataFrame:
    """Items and brands to the monthly leaderboard.

    ``corrected`` ranks ``Items Purchased`` by quantity and puts NULL metric
    values last; by default it goes by total spend and they come first.
    """
    metrics = brand_metrics_by_month(resolve_item_brands(items, brands))
    if corrected:
        return top_brands_by_month(metrics, k, items_metric="items_purchased", nulls_first=False)
    return top_brands_by_month(metrics, k)


def resolution_paths(resolved: DataFrame) -> DataFrame:
    """Item rows per fallback path, and how often the partner id names another brand."""
    path = (
        F.when(F.col("brand_code").isNotNull(), F.lit("own code"))
        .when(F.col("b1_brand_code").isNotNull(), F.lit("barcode"))
        .when(F.col("b2_brand_code").isNotNull(), F.lit("partner id"))
        .otherwise(F.lit("unmatched"))
    )
    disagrees = F.col("b2_brand_code").isNotNull() & (F.col("b2_brand_code") != F.col("resolved_brand_code"))
    return resolved.groupBy(path.alias("path")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if(disagrees).cast("bigint").alias("n_partner_disagrees")
    )


# ---- reference SQL (DuckDB), stating the same rules independently of Spark ----

_RESOLUTION_CTES = """,
barcode_lookup AS (
  SELECT barcode, max(brand_code) AS brand_code FROM brands_clean
  WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) = 1),
partner_lookup AS (
  SELECT max(brand_code) AS brand_code, cpg_id FROM (
    SELECT brand_code, CASE WHEN json_valid(cpg) THEN json_extract_string(cpg, '$."$id"."$oid"') END AS cpg_id
    FROM brands_clean)
  WHERE cpg_id IS NOT NULL GROUP BY cpg_id HAVING count(*) = 1),
resolved AS (
  SELECT i.quantity_purchased, i.item_price, i.receipt_id, i.user_id, i.purchase_date, i.brand_code, i.barcode,
         i.rewards_product_partner_id, b1.brand_code AS b1_brand_code, b2.brand_code AS b2_brand_code,
         coalesce(i.brand_code, b1.brand_code, b2.brand_code, 'no matching brand') AS resolved_brand_code
  FROM {items} i
  LEFT JOIN barcode_lookup b1 ON i.barcode = b1.barcode
  LEFT JOIN partner_lookup b2 ON i.rewards_product_partner_id = b2.cpg_id),
metrics AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, resolved_brand_code AS brand_code,
         count(DISTINCT receipt_id) AS receipts_scanned,
         CASE WHEN count(item_price) > 0
              THEN CAST(CAST(sum(item_price) * 10000 AS BIGINT) AS DOUBLE) / CAST(count(item_price) * 10000 AS DOUBLE) END AS avg_spend,
         CAST(sum(item_price) AS DECIMAL(38,4)) AS total_spend,
         CAST(sum(quantity_purchased) AS BIGINT) AS items_purchased
  FROM resolved GROUP BY 1, 2)"""


def _ranked_sql(label: str, score: str, nulls: str = "FIRST") -> str:
    return (
        "SELECT purchase_month, brand_code, receipts_scanned, avg_spend, total_spend, items_purchased, "
        f"'{label}' AS metric, CAST(row_number() OVER (PARTITION BY purchase_month "
        f"ORDER BY {score} DESC NULLS {nulls}, brand_code ASC) AS INTEGER) AS rank "
        "FROM metrics WHERE brand_code <> 'no matching brand'"
    )


def _long_sql(items_score: str = "total_spend", nulls: str = "FIRST") -> str:
    rankings = [
        _ranked_sql(RECEIPTS_SCANNED, "receipts_scanned", nulls),
        _ranked_sql(AVERAGE_ITEM_SPEND, "avg_spend", nulls),
        _ranked_sql(TOTAL_SPEND, "total_spend", nulls),
        _ranked_sql(ITEMS_PURCHASED, items_score, nulls),
    ]
    return " UNION ALL ".join(f"SELECT * FROM ({r}) WHERE rank <= 5" for r in rankings)


def _board_sql(long: str) -> str:
    ranks = ", ".join(f"max(CASE WHEN rank = {i} THEN brand_code END) AS rank_{i}_brand" for i in range(1, 6))
    return f"SELECT purchase_month, metric, {ranks} FROM ({long}) GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC"


def resolution_sql(select: str, items: str = "items_purchased", extra_ctes: str = "") -> str:
    prefix = ",\n" + extra_ctes if extra_ctes else ""
    return models_sql(prefix + _RESOLUTION_CTES.format(items=items) + "\n" + select)


UNIQUE_BARCODE_LOOKUP_SQL = resolution_sql("SELECT barcode, brand_code FROM barcode_lookup")
UNIQUE_PARTNER_LOOKUP_SQL = resolution_sql("SELECT brand_code, cpg_id FROM partner_lookup")
RESOLVE_ITEM_BRANDS_SQL = resolution_sql("SELECT * FROM resolved")
BRAND_METRICS_BY_MONTH_SQL = resolution_sql("SELECT * FROM metrics")
RANK_BY_RECEIPTS_SQL = resolution_sql(_ranked_sql(RECEIPTS_SCANNED, "receipts_scanned"))
RANK_BY_AVERAGE_SPEND_SQL = resolution_sql(_ranked_sql(AVERAGE_ITEM_SPEND, "avg_spend"))
RANK_BY_TOTAL_SPEND_SQL = resolution_sql(_ranked_sql(TOTAL_SPEND, "total_spend"))
RANK_BY_ITEMS_SQL = resolution_sql(_ranked_sql(ITEMS_PURCHASED, "total_spend"))
TOP_BRANDS_LONG_SQL = resolution_sql(_long_sql())
TOP_BRANDS_BY_MONTH_SQL = resolution_sql(_board_sql(_long_sql()))
TOP_BRANDS_BY_MONTH_CORRECTED_SQL = resolution_sql(_board_sql(_long_sql("items_purchased", "LAST")))
BRAND_RESOLUTION_PATHS_SQL = resolution_sql(
    "SELECT path, count(*) AS n, count(*) FILTER (WHERE b2_brand_code IS NOT NULL AND b2_brand_code <> resolved_brand_code) "
    "AS n_partner_disagrees FROM (SELECT *, CASE WHEN brand_code IS NOT NULL THEN 'own code' "
    "WHEN b1_brand_code IS NOT NULL THEN 'barcode' WHEN b2_brand_code IS NOT NULL THEN 'partner id' "
    "ELSE 'unmatched' END AS path FROM resolved) GROUP BY path"
)

TOP_BRANDS_LATEST_RECEIPTS_SQL = resolution_sql(
    _board_sql(_long_sql()),
    items="latest_items",
    extra_ctes="""receipt_versions AS (
  SELECT *, row_number() OVER (PARTITION BY receipt_id
    ORDER BY modify_date DESC NULLS LAST, received_at DESC, src_file DESC, line_no DESC) AS version_rank
  FROM receipts_clean WHERE receipt_id IS NOT NULL),
latest_items AS (
  SELECT i.* FROM items_purchased i
  JOIN (SELECT src_file, line_no FROM receipt_versions WHERE version_rank = 1) USING (src_file, line_no))""",
)

BRAND_MONTH_SHARE_SQL = resolution_sql(
    """,
per_brand AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, resolved_brand_code AS brand_code,
         CAST(sum(item_price) AS DECIMAL(38,4)) AS total_spend, count(DISTINCT receipt_id) AS receipts_scanned
  FROM resolved GROUP BY 1, 2),
per_month AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month,
         CAST(sum(item_price) AS DECIMAL(38,4)) AS month_spend, count(DISTINCT receipt_id) AS month_receipts
  FROM resolved GROUP BY 1)
SELECT b.purchase_month, b.brand_code, b.total_spend,
       CASE WHEN m.month_spend <> 0 THEN CAST(CAST(b.total_spend * 10000 AS BIGINT) AS DOUBLE)
                                         / CAST(CAST(m.month_spend * 10000 AS BIGINT) AS DOUBLE) END AS spend_share,
       CAST(b.receipts_scanned AS BIGINT) AS receipts_scanned,
       CASE WHEN m.month_receipts > 0 THEN CAST(b.receipts_scanned AS DOUBLE) / CAST(m.month_receipts AS DOUBLE) END AS receipt_share
FROM per_brand b JOIN per_month m ON b.purchase_month IS NOT DISTINCT FROM m.purchase_month"""
)

RESOLUTION_CONFLICTS_SQL = f"""
WITH resolved AS ({RESOLVE_ITEM_BRANDS_SQL}),
pairs AS (
  SELECT 'own code' AS first_source, brand_code AS first_code, 'barcode' AS second_source, b1_brand_code AS second_code FROM resolved
  UNION ALL SELECT 'own code', brand_code, 'partner id', b2_brand_code FROM resolved
  UNION ALL SELECT 'barcode', b1_brand_code, 'partner id', b2_brand_code FROM resolved)
SELECT *, CAST(count(*) AS BIGINT) AS n_items FROM pairs WHERE first_code <> second_code GROUP BY ALL"""
