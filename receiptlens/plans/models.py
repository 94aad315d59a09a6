"""The four typed models built from the raw all-text tables.

``users_clean``, ``brands_clean`` and ``receipts_clean`` are one ``select``
each over their raw table; ``items_purchased`` flattens the receipts' item
lists with a single ``posexplode`` over one parse of each list. Nothing is
merged, filtered or deduplicated: repeated rows are data the audit reports on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from receiptlens.functions import (
    amount,
    epoch_millis_timestamp,
    object_id,
    reference_id,
    strict_boolean,
    strict_int,
)
from receiptlens.operators.projection import select_once
from receiptlens.sources.exports import RECEIPT_FIELDS, document_field, parsed_documents, text_schema, wrapped_field

# Item fields the models read from each element of rewardsReceiptItemList.
ITEM_FIELDS = ("quantityPurchased", "itemPrice", "brandCode", "barcode", "rewardsProductPartnerId")
ITEM_LIST_TYPE = ArrayType(text_schema(ITEM_FIELDS))
# Where ``parsed_documents`` finds the item list.
DOCUMENT_ITEMS = "$[0].rewardsReceiptItemList"

USERS_CLEAN_COLUMNS = ("state", "role", "active", "user_id", "created_date", "last_login")
BRANDS_CLEAN_COLUMNS = ("barcode", "brand_code", "category", "category_code", "cpg", "top_brand", "name", "_id")
RECEIPTS_CLEAN_COLUMNS = (
    "bonus_points_earned",
    "bonus_points_earned_reason",
    "points_earned",
    "purchased_item_count",
    "rewards_receipt_status",
    "total_spent",
    "user_id",
    "receipt_id",
    "create_date",
    "date_scanned",
    "finished_date",
    "modify_date",
    "points_awarded_date",
    "purchase_date",
)
# Raw receipt fields each typed model reads; parsing only these skips copying
# the rest (the item list is most of a receipt's text).
RECEIPT_HEADER_FIELDS = tuple(f for f in RECEIPT_FIELDS if f != "rewardsReceiptItemList")
# Receipt fields that stay text; the others become amounts, ids or dates.
RECEIPT_TEXT_FIELDS = ("bonusPointsEarned", "bonusPointsEarnedReason", "rewardsReceiptStatus", "userId")
ITEM_SOURCE_FIELDS = ("_id", "userId", "purchaseDate", "rewardsReceiptItemList")

ITEMS_PURCHASED_COLUMNS = (
    "quantity_purchased",
    "item_price",
    "receipt_id",
    "user_id",
    "purchase_date",
    "brand_code",
    "barcode",
    "rewards_product_partner_id",
)


def user_columns() -> list[Column]:
    return [
        F.col("state"),
        F.col("role"),
        strict_boolean("active", "users.active").alias("active"),
        object_id("_id").alias("user_id"),
        epoch_millis_timestamp("createdDate").alias("created_date"),
        epoch_millis_timestamp("lastLogin").alias("last_login"),
    ]


def users_clean(raw_users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed users, one row per user document, repeats kept."""
    return raw_users.select(*keep, *user_columns())


def brand_columns() -> list[Column]:
    return [
        F.col("barcode"),
        F.col("brandCode").alias("brand_code"),
        F.col("category"),
        F.col("categoryCode").alias("category_code"),
        F.col("cpg"),
        F.col("topBrand").alias("top_brand"),
        F.col("name"),
        object_id("_id").alias("_id"),
    ]


def brands_clean(raw_brands: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed brands; ``cpg`` stays JSON text and ``top_brand`` stays text."""
    return raw_brands.select(*keep, *brand_columns())


def with_cpg_id(brands: DataFrame) -> DataFrame:
    """Adds ``cpg_id``, the manufacturer id at ``cpg.$id.$oid`` (NULL when absent)."""
    return brands.withColumn("cpg_id", reference_id("cpg"))


def receipt_columns() -> list[Column]:
    return [
        F.col("bonusPointsEarned").alias("bonus_points_earned"),
        F.col("bonusPointsEarnedReason").alias("bonus_points_earned_reason"),
        amount("pointsEarned").alias("points_earned"),
        amount("purchasedItemCount").alias("purchased_item_count"),
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        amount("totalSpent").alias("total_spent"),
        F.col("userId").alias("user_id"),
        object_id("_id").alias("receipt_id"),
        epoch_millis_timestamp("createDate").alias("create_date"),
        epoch_millis_timestamp("dateScanned").alias("date_scanned"),
        epoch_millis_timestamp("finishedDate").alias("finished_date"),
        epoch_millis_timestamp("modifyDate").alias("modify_date"),
        epoch_millis_timestamp("pointsAwardedDate").alias("points_awarded_date"),
        epoch_millis_timestamp("purchaseDate").alias("purchase_date"),
    ]


def receipts_clean(raw_receipts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed receipt headers, one row per receipt document; the item list is not read."""
    return raw_receipts.select(*keep, *receipt_columns())


def typed_items(parsed: Column, path: str) -> Column:
    """The list at ``path`` of a variant as ``array<struct<text fields>>``; NULL if absent, JSON null or no list.

    This costs about as much as parsing the text. Keep the result in a column
    of its own, which ``item_list`` and ``item_list_fault`` name several times.
    """
    return F.try_variant_get(parsed, path, ITEM_LIST_TYPE.simpleString())


def item_list_fault(parsed: Column, path: str, typed: Column) -> Column:
    """What is wrong with the list at ``path`` of a variant, read as ``typed``; NULL if ``item_list`` takes it."""
    given = F.try_variant_get(parsed, path, "string")
    texts = F.try_variant_get(parsed, path, "array<string>")
    lost = F.when(typed.isNull(), given.isNotNull()).when(
        F.exists(typed, lambda item: item.isNull()),
        F.size(F.array_compact(texts)) > F.size(F.array_compact(typed)),
    )
    return F.when(lost, F.concat(F.lit("rewardsReceiptItemList is not a JSON array of objects: "), F.left(given, F.lit(200))))


def sound_items(items: Column, fault: Column) -> Column:
    """``items``, or a failed job if their list has a ``fault``."""
    return F.when(fault.isNotNull(), F.raise_error(fault).cast(ITEM_LIST_TYPE)).otherwise(items)


def item_list(parsed: Column, path: str, typed: Column) -> Column:
    """``typed``, the ``typed_items`` at ``path`` of a variant; absent or JSON null gives NULL.

    A value that is not a list, or an element that is neither an object nor
    JSON null, fails the job; the casts alone would turn it into NULL.
    """
    return sound_items(typed, item_list_fault(parsed, path, typed))


def with_item_list(raw_receipts: DataFrame, *columns: Column | str, name: str = "_items") -> DataFrame:
    """``columns`` plus the checked, parsed item list as ``name``, parsing each list once."""
    parsed = raw_receipts.select(*columns, F.parse_json("rewardsReceiptItemList").alias("_list"))
    kept = [c for c in parsed.columns if c != "_list"]
    typed = parsed.withColumn("_typed", typed_items(F.col("_list"), "$"))
    return select_once(typed, *kept, item_list(F.col("_list"), "$", F.col("_typed")).alias(name))


def items_purchased(raw_receipts: DataFrame, keep: Sequence[str] = (), with_position: bool = False) -> DataFrame:
    """One row per element of each receipt document's item list, repeats kept.

    ``raw_receipts`` holds the item list as JSON text (a raw table). With
    ``with_position`` the 1-based ``item_index`` of the element is added after
    ``keep``, so ``(keep..., item_index)`` identifies an item row.
    """
    header = with_item_list(
        raw_receipts,
        *keep,
        object_id("_id").alias("receipt_id"),
        F.col("userId").alias("user_id"),
        epoch_millis_timestamp("purchaseDate").alias("purchase_date"),
    )
    return explode_items(header, keep, with_position)


def item_header_fields() -> dict[str, Column]:
    """The receipt columns that item rows carry, for ``parsed_documents``."""
    return {
        "receipt_id": wrapped_field("_id", "$oid"),
        "user_id": document_field("userId"),
        "purchase_date": F.timestamp_millis(wrapped_field("purchaseDate", "$date").cast("bigint")),
    }


def documents_with_items(lines: DataFrame, keep: Sequence[str], fields: dict[str, Column]) -> DataFrame:
    """``parsed_documents`` plus the checked item list of each as ``_items``."""
    typed = {"_typed": typed_items(F.col("_parsed"), DOCUMENT_ITEMS)}
    items = {"_items": item_list(F.col("_parsed"), DOCUMENT_ITEMS, F.col("_typed"))}
    return parsed_documents(lines, keep, fields | items, typed)


def items_from_documents(lines: DataFrame, keep: Sequence[str] = (), with_position: bool = False) -> DataFrame:
    """``items_purchased`` straight from export lines, parsing each document once."""
    return explode_items(documents_with_items(lines, keep, item_header_fields()), keep, with_position)


def explode_items(header: DataFrame, keep: Sequence[str], with_position: bool) -> DataFrame:
    """Receipt rows with a parsed ``_items`` list to one typed row per element."""
    # The outer form plus a position filter drops absent and empty lists just as
    # posexplode does, but keeps the optimizer from inferring a size filter that
    # it would push below the parse and so evaluate the JSON parse twice.
    exploded = header.select(
        *keep, "receipt_id", "user_id", "purchase_date", F.posexplode_outer("_items").alias("_pos", "_item")
    ).filter(F.col("_pos").isNotNull())
    position = [(F.col("_pos") + 1).cast("int").alias("item_index")] if with_position else []
    item = F.col("_item")
    return exploded.select(
        *keep,
        *position,
        strict_int(item["quantityPurchased"]).alias("quantity_purchased"),
        amount(item["itemPrice"]).alias("item_price"),
        "receipt_id",
        "user_id",
        "purchase_date",
        item["brandCode"].alias("brand_code"),
        item["barcode"].alias("barcode"),
        item["rewardsProductPartnerId"].alias("rewards_product_partner_id"),
    )

def _oid_sql(c: str) -> str:
    return f"CASE WHEN json_valid({c}) THEN json_extract_string({c}, '$.\"$oid\"') END"


def _date_sql(c: str) -> str:
    return f"make_timestamp(CAST(CASE WHEN json_valid({c}) THEN json_extract_string({c}, '$.\"$date\"') END AS BIGINT) * 1000)"


def _dec_sql(c: str) -> str:
    return f"CAST({c} AS DECIMAL(18,4))"


# DuckDB SQL for the typed models, as common table expressions after the raw
# tables (see receiptlens.sources.exports.RAW_TABLES_SQL).
TYPED_MODELS_SQL = ",\n".join(
    [
        "users_clean AS (SELECT state, role, CAST(active AS BOOLEAN) AS active, "
        f"{_oid_sql('_id')} AS user_id, {_date_sql('createdDate')} AS created_date, {_date_sql('lastLogin')} AS last_login, "
        "src_file, line_no, received_at FROM raw_users)",
        'brands_clean AS (SELECT barcode, "brandCode" AS brand_code, category, "categoryCode" AS category_code, cpg, '
        f'"topBrand" AS top_brand, name, {_oid_sql("_id")} AS _id FROM raw_brands)',
        'receipts_clean AS (SELECT "bonusPointsEarned" AS bonus_points_earned, "bonusPointsEarnedReason" AS bonus_points_earned_reason, '
        f'{_dec_sql(chr(34) + "pointsEarned" + chr(34))} AS points_earned, {_dec_sql(chr(34) + "purchasedItemCount" + chr(34))} AS purchased_item_count, '
        f'"rewardsReceiptStatus" AS rewards_receipt_status, {_dec_sql(chr(34) + "totalSpent" + chr(34))} AS total_spent, "userId" AS user_id, '
        f"{_oid_sql('_id')} AS receipt_id, "
        + ", ".join(
            f'{_date_sql(chr(34) + src + chr(34))} AS {dst}'
            for src, dst in (
                ("createDate", "create_date"),
                ("dateScanned", "date_scanned"),
                ("finishedDate", "finished_date"),
                ("modifyDate", "modify_date"),
                ("pointsAwardedDate", "points_awarded_date"),
                ("purchaseDate", "purchase_date"),
            )
        )
        + ', "rewardsReceiptItemList" AS item_list, src_file, line_no, received_at FROM raw_receipts)',
        "items_purchased AS (SELECT CAST(json_extract_string(item, '$.quantityPurchased') AS INTEGER) AS quantity_purchased, "
        "CAST(json_extract_string(item, '$.itemPrice') AS DECIMAL(18,4)) AS item_price, receipt_id, user_id, purchase_date, "
        "json_extract_string(item, '$.brandCode') AS brand_code, json_extract_string(item, '$.barcode') AS barcode, "
        "json_extract_string(item, '$.rewardsProductPartnerId') AS rewards_product_partner_id, src_file, line_no, item_index "
        "FROM (SELECT *, unnest(CAST(item_list AS JSON[])) AS item, generate_subscripts(CAST(item_list AS JSON[]), 1) AS item_index "
        "FROM receipts_clean WHERE item_list IS NOT NULL))",
    ]
)


def models_sql(select: str) -> str:
    """A complete DuckDB statement: raw tables and typed models, then ``select``."""
    from receiptlens.sources.exports import RAW_TABLES_SQL

    return f"WITH {RAW_TABLES_SQL},\n{TYPED_MODELS_SQL}\n{select}"


USERS_CLEAN_SQL = models_sql("SELECT " + ", ".join(USERS_CLEAN_COLUMNS) + " FROM users_clean")
BRANDS_CLEAN_SQL = models_sql("SELECT " + ", ".join(BRANDS_CLEAN_COLUMNS) + " FROM brands_clean")
RECEIPTS_CLEAN_SQL = models_sql("SELECT " + ", ".join(RECEIPTS_CLEAN_COLUMNS) + " FROM receipts_clean")
ITEMS_PURCHASED_SQL = models_sql("SELECT " + ", ".join(ITEMS_PURCHASED_COLUMNS) + " FROM items_purchased")
