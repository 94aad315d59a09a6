"""Export lines to raw all-text tables, plus the quarantine of bad lines.

An export line table has one row per line of a JSON-lines export file:
``src_file``, ``line_no``, ``received_at`` and the untouched text ``doc``.
A line is a *document* when its text is exactly one JSON object. Documents
land as one row of declared text fields; every other line is set aside in
the quarantine with its file and line number, so the two together cover the
input exactly once.

Each text is parsed once, in the JVM, which both checks it and gives its
fields; there is one task per input split and no shuffle, so landing scales with the number of
files and executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from receiptlens.functions.extjson import json_field
from receiptlens.operators.projection import select_once

# Top-level fields each export declares, in the order the raw tables keep them.
RECEIPT_FIELDS = (
    "_id",
    "bonusPointsEarned",
    "bonusPointsEarnedReason",
    "createDate",
    "dateScanned",
    "finishedDate",
    "modifyDate",
    "pointsAwardedDate",
    "pointsEarned",
    "purchaseDate",
    "purchasedItemCount",
    "rewardsReceiptItemList",
    "rewardsReceiptStatus",
    "totalSpent",
    "userId",
)
USER_FIELDS = ("_id", "state", "createdDate", "lastLogin", "role", "active")
BRAND_FIELDS = ("_id", "barcode", "brandCode", "category", "categoryCode", "cpg", "topBrand", "name")

# Entity name -> (export line table, declared fields).
ENTITY_TABLES = {
    "receipts": ("receipt_docs", RECEIPT_FIELDS),
    "users": ("user_docs", USER_FIELDS),
    "brands": ("brand_docs", BRAND_FIELDS),
}

LINE_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("doc", StringType()),
    ]
)

LINE_KEY = ("src_file", "line_no")


def read_export_lines(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one export-line table (``receipt_docs``, ``user_docs`` or ``brand_docs``)."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


# Lines one task parses before spreading them over more tasks pays for the
# extra shuffle; below this a small table is parsed where it was read.
MIN_LINES_PER_SPLIT = 10_000


def spread_lines(lines: DataFrame, min_lines_per_split: int = MIN_LINES_PER_SPLIT) -> DataFrame:
    """Lines spread over every core when a few large splits would leave cores idle.

    JSON parsing is the costly step and runs once per input split. A file can
    be cut into many splits, but a Parquet row group is read by one of them and
    the others stay empty, so only splits that hold lines count; to count them
    takes the file footers only. If there are fewer than cores, the lines are
    shuffled by their place in the export, which needs no sort and so spills
    nothing. A large input has more filled splits than cores and is left as it
    is, so no raw text is shuffled at scale; a small table is left as it is too.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    filled = [row["count"] for row in lines.groupBy(F.spark_partition_id()).count().collect()]
    if len(filled) >= cores or sum(filled) <= len(filled) * min_lines_per_split:
        return lines
    return lines.repartition(cores, *LINE_KEY)


def text_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


# What stands before a number's text where a parser would not keep it as written.
NUMBER_MARK = "\uffff"
# A number that a parser writes in another way: a zero at the end of its decimals, an exponent, -0, or very many digits.
_RESPELLED = r"[ \t\r\n]*+:[ \t\r\n]*+(?:-0|-?[0-9]++\.[0-9]*0(?![0-9])|-?[0-9]++(?:\.[0-9]++)?[eE]|-?[0-9.]{38})"
# All up to the next number, texts as a whole, and a standard JSON number that a value ends with.
_TO_NUMBER = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,\]}])"
)


def numbers_as_texts(fields: Sequence[str], doc: Column | str = "doc") -> Column:
    """The JSON text with every number as a text behind ``NUMBER_MARK``, if parsing would respell one of ``fields``.

    What is no standard JSON stays so. ``numbers_as_written`` undoes it in what is parsed from the result.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    marked = F.contains(doc, F.lit(NUMBER_MARK)) | F.regexp_like(doc, F.lit(r"(?i)\\uffff"))
    changed = F.regexp_replace(doc, _TO_NUMBER, f'$1"{NUMBER_MARK}$2"')
    # One pattern a field: each begins with a fixed text, which is found many times faster than a choice of texts.
    respelled = reduce(or_, [F.regexp_like(doc, F.lit(f'"{field}"{_RESPELLED}')) for field in fields])
    return F.when(respelled & ~marked, changed).otherwise(doc)


def numbers_as_written(text: Column) -> Column:
    """A field's text, or the JSON text of an object or array, with its numbers as the document has them."""
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), F.regexp_replace(text, f'"?{NUMBER_MARK}([-+.0-9eE]++)"?', "$1")).otherwise(text)


def strict_json(doc: Column | str = "doc") -> Column:
    """``[doc, hash of doc]`` as a variant, NULL if that is not standard JSON.

    The hash behind the text shows whether the text is one value: if it closes
    the array itself, or holds a second value, the hash is not the second
    element. Single quotes, raw control characters and repeated keys are
    refused.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.try_parse_json(F.concat(F.lit("["), doc, F.lit(","), F.xxhash64(doc).cast("string"), F.lit("]")))


def _is_object(parsed: Column, doc: Column) -> Column:
    one_value = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(doc)
    return F.coalesce(one_value & F.regexp_like(doc, F.lit(r"^[ \t\r\n]*\{")), F.lit(False))


def is_document(doc: Column | str = "doc") -> Column:
    """True when the text is exactly one JSON object, else false (never NULL)."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return _is_object(strict_json(doc), doc)


def document_field(name: str, kind: str = "string") -> Column:
    """A top-level field of the column ``_parsed`` that ``parsed_documents`` gives its columns."""
    return F.try_variant_get("_parsed", f"$[0].{name}", kind)


def wrapped_field(name: str, key: str) -> Column:
    """Like ``json_field(document_field(name), key)``, mostly without writing the field as text and parsing that.

    Only a field that is absent, or is itself a text holding JSON, takes the longer way.
    """
    inside = F.try_variant_get("_parsed", f"$[0].{name}['{key}']", "string")
    return F.coalesce(inside, json_field(document_field(name), key))


def unquoted_field(name: str) -> Column:
    """Like ``document_field``, but a JSON string keeps its quotes, so that ``"true"`` is not ``true``."""
    text = document_field(name)
    is_text = F.schema_of_variant(document_field(name, "variant")) == "STRING"
    return F.when(is_text, F.concat(F.lit('"'), text, F.lit('"'))).otherwise(text)


def parsed_documents(
    lines: DataFrame, keep: Sequence[str], fields: dict[str, Column], shared: dict[str, Column] | None = None
) -> DataFrame:
    """``keep`` and ``fields`` (made with ``document_field``) of each document, from one parse of its text.

    ``shared`` names costly columns, also made from the document, that ``fields`` use more than once.
    """
    parsed = lines.withColumn("_parsed", strict_json("doc")).withColumns(shared or {})
    # select_once: a later filter on a parsed field must not copy the parse
    # into the filter and run it twice.
    once = select_once(
        parsed,
        *keep,
        _is_object(F.col("_parsed"), F.col("doc")).alias("_is_document"),
        *[column.alias(name) for name, column in fields.items()],
    )
    return once.filter("_is_document").drop("_is_document")


def parse_documents(
    lines: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("src_file", "line_no"), as_written: Sequence[str] | None = None
) -> DataFrame:
    """Documents of ``lines`` with each declared field as text.

    A JSON string gives its decoded value, a number or boolean its JSON text as
    written, an object or array its JSON text; an absent key or JSON null gives
    NULL. Keys match case-sensitively and undeclared keys are dropped. Callers
    that only need some numbers as written (``500.0``, not ``500``) name those
    fields in ``as_written``, which saves looking for the others.
    """
    written = lines.withColumn("doc", numbers_as_texts(fields if as_written is None else as_written))
    documents = parsed_documents(written, keep, {field: document_field(field) for field in fields})
    return documents.select(*keep, *[numbers_as_written(F.col(field)).alias(field) for field in fields])


def user_documents(lines: DataFrame) -> DataFrame:
    """User documents for typing; ``active`` keeps the quotes of a text, which is no valid flag."""
    fields = {field: document_field(field) for field in USER_FIELDS}
    return parsed_documents(lines, LINE_KEY, fields | {"active": unquoted_field("active")})


def land_raw(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Raw all-text table of one export: ``src_file``, ``line_no`` and the declared fields."""
    return parse_documents(lines, fields, keep=LINE_KEY)


def quarantine(entity_lines: dict[str, DataFrame]) -> DataFrame:
    """Every line that is not one JSON object: ``entity, src_file, line_no, doc``."""
    parts = [
        lines.filter(~is_document("doc")).select(
            F.lit(entity).alias("entity"), "src_file", "line_no", "doc"
        )
        for entity, lines in entity_lines.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_file_health(entity_lines: dict[str, DataFrame]) -> DataFrame:
    """Per export file: lines, documents, bad lines and the highest line number.

    One aggregate per entity keyed by file; the partial (map-side) aggregate
    collapses each file's lines before the shuffle, so a huge file costs one
    row per task in the exchange.
    """
    parts = []
    for entity, lines in entity_lines.items():
        parts.append(
            lines.groupBy("src_file")
            .agg(
                F.min("received_at").alias("received_at"),
                F.count(F.lit(1)).alias("n_lines"),
                F.count_if(~is_document("doc")).alias("n_bad"),
                F.max("line_no").alias("max_line_no"),
            )
            .select(
                F.lit(entity).alias("entity"),
                "src_file",
                "received_at",
                "n_lines",
                (F.col("n_lines") - F.col("n_bad")).alias("n_documents"),
                "n_bad",
                "max_line_no",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _document_lines_sql(name: str, table: str) -> str:
    return (
        f"{name} AS (SELECT src_file, line_no, received_at, doc FROM {table} "
        "WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END)"
    )


def _raw_sql(name: str, lines: str, fields: Sequence[str]) -> str:
    cols = ", ".join(f"json_extract_string(doc, '$.\"{f}\"') AS \"{f}\"" for f in fields)
    return f"{name} AS (SELECT src_file, line_no, received_at, {cols} FROM {lines})"


# DuckDB SQL over the export-line tables, as common table expressions: the
# document lines of each table and the raw all-text tables. Reference SQL of
# the jobs builds on these; it states the same rules independently of Spark.
RAW_TABLES_SQL = ",\n".join(
    [
        _document_lines_sql("receipt_doc_lines", "receipt_docs"),
        _document_lines_sql("user_doc_lines", "user_docs"),
        _document_lines_sql("brand_doc_lines", "brand_docs"),
        _raw_sql("raw_receipts", "receipt_doc_lines", RECEIPT_FIELDS),
        _raw_sql("raw_users", "user_doc_lines", USER_FIELDS),
        _raw_sql("raw_brands", "brand_doc_lines", BRAND_FIELDS),
    ]
)

_BAD_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, src_file, line_no, received_at, doc, "
    "NOT coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS bad "
    f"FROM {table}"
    for entity, (table, _) in ENTITY_TABLES.items()
)

LAND_RECEIPTS_RAW_SQL = (
    f"WITH {RAW_TABLES_SQL} SELECT src_file, line_no, "
    + ", ".join(f'"{f}"' for f in RECEIPT_FIELDS)
    + " FROM raw_receipts"
)
LAND_USERS_RAW_SQL = (
    f"WITH {RAW_TABLES_SQL} SELECT src_file, line_no, " + ", ".join(f'"{f}"' for f in USER_FIELDS) + " FROM raw_users"
)
LAND_BRANDS_RAW_SQL = (
    f"WITH {RAW_TABLES_SQL} SELECT src_file, line_no, " + ", ".join(f'"{f}"' for f in BRAND_FIELDS) + " FROM raw_brands"
)
QUARANTINE_BAD_LINES_SQL = f"SELECT entity, src_file, line_no, doc FROM ({_BAD_LINES_SQL}) WHERE bad"
EXPORT_FILE_HEALTH_SQL = (
    f"SELECT entity, src_file, CAST(min(received_at) AS TIMESTAMP) AS received_at, count(*) AS n_lines, "
    "count(*) - count(*) FILTER (WHERE bad) AS n_documents, count(*) FILTER (WHERE bad) AS n_bad, "
    f"max(line_no) AS max_line_no FROM ({_BAD_LINES_SQL}) GROUP BY entity, src_file"
)
