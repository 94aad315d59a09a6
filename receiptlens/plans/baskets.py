"""What brands share a receipt, and which brand an unmatched barcode likely belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.plans.leaderboard import UNMATCHED, resolution_sql
from receiptlens.session import ensure_checkpoint_dir

# A pair is listed if at least one in so many baskets holds both brands.
BASKETS_PER_PAIR = 1000


def brands_bought_together(resolved: DataFrame, baskets_per_pair: int = BASKETS_PER_PAIR) -> DataFrame:
    """Pairs of brands that share at least one in ``baskets_per_pair`` baskets, and their lift.

    A basket is the set of matched brands on a receipt. Both brands of a listed
    pair are in as many baskets as the pair itself, so rarer brands are left out
    before pairs are formed. What stays is at most ``baskets_per_pair`` times
    the mean basket size, which bounds the pairs of even the largest receipt.
    """
    ensure_checkpoint_dir(resolved.sparkSession)
    held = (
        resolved.filter(F.col("receipt_id").isNotNull() & (F.col("resolved_brand_code") != UNMATCHED))
        .select("receipt_id", F.col("resolved_brand_code").alias("brand"))
        .distinct()
        .checkpoint()
    )
    n_baskets = held.select("receipt_id").distinct().count()

    def frequent(count: str):
        return F.col(count) * baskets_per_pair >= n_baskets

    brands = held.groupBy("brand").agg(F.count(F.lit(1)).alias("n")).filter(frequent("n"))
    baskets = held.join(brands, "brand").groupBy("receipt_id").agg(F.sort_array(F.collect_list(F.struct("brand", "n"))).alias("_brands"))
    first = baskets.select("_brands", F.posexplode("_brands").alias("_at", "_1"))
    pairs = first.select("_1", F.explode(F.slice("_brands", F.col("_at") + 2, F.size("_brands"))).alias("_2"))
    together = pairs.groupBy(
        F.col("_1.brand").alias("brand_1"), F.col("_2.brand").alias("brand_2"), F.col("_1.n").alias("n_brand_1"), F.col("_2.n").alias("n_brand_2")
    ).agg(F.count(F.lit(1)).alias("n_together"))
    by_chance = F.col("n_brand_1").cast("double") * F.col("n_brand_2")
    lift = F.col("n_together").cast("double") * n_baskets / by_chance
    return together.filter(frequent("n_together")).select("brand_1", "brand_2", "n_together", "n_brand_1", "n_brand_2", lift.alias("lift"))


def unmatched_barcode_brands(resolved: DataFrame) -> DataFrame:
    """For each barcode on unmatched items, the brand code most receipts give beside that barcode.

    Only an item's own, non-empty code counts, once for each receipt; ties go
    to the first code. Barcodes that never stand beside a code are left out.
    The items are read once: they shrink to one row per barcode and receipt,
    then to one per barcode and code, then to one per barcode.
    """
    names_code = F.col("receipt_id").isNotNull() & (F.col("brand_code") != "")
    on_receipt = (
        resolved.filter(F.col("barcode").isNotNull())
        .groupBy("barcode", F.when(names_code, F.col("receipt_id")).alias("receipt_id"))
        .agg(
            F.collect_set(F.when(names_code, F.col("brand_code"))).alias("_codes"),
            F.count_if(F.col("resolved_brand_code") == UNMATCHED).alias("_unmatched"),
        )
    )
    # The receipt itself counts with its first code only.
    by_code = (
        on_receipt.select("barcode", "_unmatched", F.posexplode_outer("_codes").alias("_at", "brand_code"))
        .groupBy("barcode", "brand_code")
        .agg(
            F.count(F.lit(1)).alias("n_receipts"),
            F.count_if(F.col("_at") == 0).alias("_first"),
            F.sum(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_unmatched"))).alias("_unmatched"),
        )
    )
    most_receipts = F.when(F.col("brand_code").isNotNull(), F.struct(-F.col("n_receipts"), "brand_code"))
    by_barcode = by_code.groupBy("barcode").agg(
        F.min_by(F.struct("brand_code", "n_receipts"), most_receipts).alias("_best"),
        F.sum("_first").alias("n_receipts_any"),
        F.sum("_unmatched").alias("n_unmatched_items"),
    )
    suggested = by_barcode.filter(F.col("_best").isNotNull() & (F.col("n_unmatched_items") > 0))
    return suggested.select("barcode", "_best.brand_code", "_best.n_receipts", "n_receipts_any", "n_unmatched_items")


# ---- reference SQL (DuckDB) ----

BRANDS_BOUGHT_TOGETHER_SQL = resolution_sql(
    """,
held AS (SELECT DISTINCT receipt_id, resolved_brand_code AS brand FROM resolved
         WHERE receipt_id IS NOT NULL AND resolved_brand_code <> 'no matching brand'),
total AS (SELECT count(DISTINCT receipt_id) AS n_baskets FROM held),
counts AS (SELECT brand, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.brand AS brand_1, b.brand AS brand_2, count(*) AS n_together
          FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.brand < b.brand GROUP BY 1, 2)
SELECT brand_1, brand_2, n_together, c1.n AS n_brand_1, c2.n AS n_brand_2,
       CAST(n_together AS DOUBLE) * n_baskets / (CAST(c1.n AS DOUBLE) * c2.n) AS lift
FROM pairs JOIN counts c1 ON brand_1 = c1.brand JOIN counts c2 ON brand_2 = c2.brand CROSS JOIN total
WHERE 1000 * n_together >= n_baskets"""
)

UNMATCHED_BARCODE_BRANDS_SQL = resolution_sql(
    """,
support AS (SELECT barcode, brand_code, count(DISTINCT receipt_id) AS n_receipts FROM resolved
            WHERE receipt_id IS NOT NULL AND barcode IS NOT NULL AND brand_code <> '' GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY n_receipts DESC, brand_code) AS place FROM support)
SELECT b.barcode, b.brand_code, b.n_receipts,
       (SELECT count(DISTINCT receipt_id) FROM resolved r WHERE r.barcode = b.barcode AND r.brand_code <> '') AS n_receipts_any,
       u.n_unmatched_items
FROM best b JOIN (SELECT barcode, count(*) AS n_unmatched_items FROM resolved
                  WHERE resolved_brand_code = 'no matching brand' GROUP BY 1) u ON b.barcode = u.barcode
WHERE place = 1"""
)
