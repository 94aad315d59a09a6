"""Keep the monthly brand leaderboard current as receipt lines stream in.

Two streams follow each other. The first flattens receipts into items with
their brands and appends them to a table. The second adds the new items up per
month and brand. Spend and quantities are sums, but a receipt counts once for a
brand however often its lines arrive, so Spark's state store holds one key for
each month, brand and receipt and lets only new ones through. A batch therefore
reads its own items alone. The months it touches get new leaderboard rows from
the stored sums; all other months keep theirs.

The state grows with the receipts; at scale, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from receiptlens.functions import utc_month_start
from receiptlens.operators.lookups import small_enough_to_broadcast
from receiptlens.plans import leaderboard as lb
from receiptlens.plans.models import items_from_documents
from receiptlens.session import ensure_checkpoint_dir
from receiptlens.sources.snapshots import Snapshots
from receiptlens.streaming.sources import run_to_end

RANKS = lb.LEADERBOARD_COLUMNS[2:]
ITEMS = "purchase_month date, brand_code string, receipt_id string, item_price decimal(18,4), quantity_purchased int"
BOARD = "purchase_month date, metric string, " + ", ".join(f"{rank} string" for rank in RANKS)


def store_items(lines_stream: DataFrame, brands: DataFrame, items_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream of items with their brands; ``brands`` is the typed brand table, read whole as a fixed lookup."""
    ensure_checkpoint_dir(brands.sparkSession)
    barcode_lookup = lb.unique_barcode_lookup(brands).checkpoint()
    partner_lookup = lb.unique_partner_lookup(brands).checkpoint()
    broadcast = small_enough_to_broadcast(barcode_lookup) and small_enough_to_broadcast(partner_lookup)
    items = lb.resolve_with_lookups(items_from_documents(lines_stream), barcode_lookup, partner_lookup, broadcast).select(
        utc_month_start("purchase_date").alias("purchase_month"),
        F.col("resolved_brand_code").alias("brand_code"),
        "receipt_id",
        "item_price",
        "quantity_purchased",
    )
    # The file sink lists what each batch wrote, so readers see every item once, replayed batches included.
    writer = items.writeStream.format("parquet").option("path", items_table).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def _summed(rows: DataFrame) -> DataFrame:
    """Sums of each month and brand; ``step`` is the last batch that added to them."""
    return rows.groupBy("purchase_month", "brand_code").agg(
        F.sum("receipts_scanned").alias("receipts_scanned"),
        F.sum("spend").cast("decimal(38,4)").alias("spend"),
        F.sum("priced").alias("priced"),
        F.sum("items_purchased").alias("items_purchased"),
        F.max("step").alias("step"),
    )


def _newest_rows(board: DataFrame) -> DataFrame:
    return board.groupBy("purchase_month", "metric").agg(F.max_by(F.struct(*RANKS, "step"), "step").alias("_row")).select(
        "purchase_month", "metric", "_row.*"
    )


def rank_items(items_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from stored items to the sums and the leaderboard below ``root``."""
    spark = items_stream.sparkSession
    sums, board = Snapshots(spark, f"{root}/sums"), Snapshots(spark, f"{root}/leaderboard")
    month_and_brand = ["purchase_month", "brand_code"]
    sold = items_stream.select(
        *month_and_brand,
        F.lit(0).cast("bigint").alias("receipts_scanned"),
        F.col("item_price").alias("spend"),
        F.col("item_price").isNotNull().cast("bigint").alias("priced"),
        F.col("quantity_purchased").cast("bigint").alias("items_purchased"),
    )
    receipts = items_stream.select(*month_and_brand, "receipt_id").filter("receipt_id IS NOT NULL").dropDuplicates()
    counted = receipts.select(*month_and_brand, F.lit(1).cast("bigint").alias("receipts_scanned"), F.lit(0).cast("bigint").alias("priced"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums.add(batch_id, batch.withColumn("step", F.lit(batch_id)), _summed)
        summed = _summed(sums.read())
        touched = summed.filter(F.col("step") == batch_id).select(F.col("purchase_month").alias("touched")).distinct()
        rows = summed.join(F.broadcast(touched), F.col("purchase_month").eqNullSafe(F.col("touched")), "left_semi")
        ranked = lb.pivot_ranks_frame(lb.top_brands_long(lb.metrics_from_sums(rows)))
        board.add(batch_id, ranked.withColumn("step", F.lit(batch_id)), _newest_rows)

    both = sold.unionByName(counted, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard as of the last batch; no rows before the first."""
    board = Snapshots(spark, f"{root}/leaderboard").read()
    rows = spark.createDataFrame([], BOARD) if board is None else _newest_rows(board)
    return rows.select(*lb.LEADERBOARD_COLUMNS).orderBy(F.col("purchase_month").asc_nulls_last(), F.col("metric").asc())


def run_leaderboard_refresh(spark: SparkSession, lines_stream: DataFrame, brands: DataFrame, root: str) -> DataFrame:
    """Run both streams to the end of the available lines and read the leaderboard."""
    run_to_end(store_items(lines_stream, brands, f"{root}/items", f"{root}/_items_checkpoint"))
    items = spark.readStream.schema(ITEMS).parquet(f"{root}/items")
    run_to_end(rank_items(items, root, f"{root}/_checkpoint"))
    return read_leaderboard(spark, root)


# ---- reference SQL (DuckDB): the refreshed board equals the batch leaderboard ----

STREAM_TOP_BRANDS_REFRESH_SQL = lb.TOP_BRANDS_BY_MONTH_SQL
