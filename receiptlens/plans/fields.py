"""Which fields the exports carry, declared or not, to notice new, vanished or retyped ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.plans.models import ITEM_FIELDS
from receiptlens.sources.exports import ENTITY_TABLES, RAW_TABLES_SQL, parsed_documents

LINE = ("src_file", "line_no", "received_at")


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(F.startswith(kind, F.lit("OBJECT")), "object")
        .when(F.startswith(kind, F.lit("ARRAY")), "array")
        .otherwise("number")
    )


def _members(rows: DataFrame, column: str) -> DataFrame:
    """A row for each key of an object, or element of an array, in the variant ``column``, as ``key`` and ``value``."""
    return rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col(column).outer())).drop(column, "pos")


def export_field_profile(entity_lines: dict[str, DataFrame]) -> DataFrame:
    """One row for each entity, level, field and JSON type that occurs, with its documents and when they landed.

    ``level`` is ``document`` for top-level keys and ``item`` for those of a
    receipt's items. No key has to be known beforehand: the documents give
    their own. A field counts once a document, however many items have it.
    """
    levels = []
    for entity, (_, declared) in ENTITY_TABLES.items():
        documents = parsed_documents(entity_lines[entity], LINE, {"_document": F.try_variant_get("_parsed", "$[0]", "variant")})
        fields = [(_members(documents, "_document"), "document", declared)]
        if entity == "receipts":
            lists = documents.select(*LINE, F.try_variant_get("_document", "$.rewardsReceiptItemList", "variant").alias("_list"))
            items = _members(lists.filter(_json_type(F.col("_list")) == "array"), "_list").drop("key").withColumnRenamed("value", "_item")
            fields.append((_members(items.filter(_json_type(F.col("_item")) == "object"), "_item"), "item", ITEM_FIELDS))
        for found, level, names in fields:
            typed = found.select(*LINE, F.col("key").alias("field"), _json_type(F.col("value")).alias("json_type"))
            once = typed.distinct() if level == "item" else typed
            counts = once.groupBy("field", "json_type").agg(
                F.count(F.lit(1)).alias("n_documents"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
            about = [F.lit(entity).alias("entity"), F.lit(level).alias("level"), "field", "json_type", F.col("field").isin(*names).alias("is_declared")]
            levels.append(counts.select(*about, "n_documents", "first_received_at", "last_received_at"))
    out = levels[0]
    for part in levels[1:]:
        out = out.union(part)
    return out


# ---- reference SQL (DuckDB) ----

_TYPE_SQL = (
    "CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' "
    "WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"
)


def _names_sql(names: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{name}'" for name in names) + ")"


EXPORT_FIELD_PROFILE_SQL = f"WITH {RAW_TABLES_SQL},\nfields AS (" + " UNION ALL ".join(
    [
        f"SELECT '{entity}' AS entity, 'document' AS level, e.key AS field, {_TYPE_SQL} AS json_type, e.key IN {_names_sql(declared)} AS is_declared, "
        f"src_file, line_no, received_at FROM {table[:-1]}_lines d, json_each(d.doc) e"
        for entity, (table, declared) in ENTITY_TABLES.items()
    ]
    + [
        f"SELECT DISTINCT 'receipts', 'item', e.key, {_TYPE_SQL}, e.key IN {_names_sql(ITEM_FIELDS)}, src_file, line_no, received_at "
        "FROM (SELECT src_file, line_no, received_at, unnest(json_extract(doc, '$.rewardsReceiptItemList[*]')) AS item FROM receipt_doc_lines) d, "
        "json_each(d.item) e WHERE json_type(d.item) = 'OBJECT'"
    ]
) + (
    ") SELECT entity, level, field, json_type, is_declared, count(*) AS n_documents, CAST(min(received_at) AS TIMESTAMP) AS first_received_at, "
    "CAST(max(received_at) AS TIMESTAMP) AS last_received_at FROM fields GROUP BY ALL"
)
