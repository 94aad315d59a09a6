"""Full refresh of the landed and typed tables.

Lands the three exports as raw all-text tables, sets bad lines aside, builds
the four typed models and publishes all eight tables by name for SQL. Every
table is replaced whole on each run. ``publish_all`` adds the leaderboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from receiptlens.plans import models
from receiptlens.plans.leaderboard import leaderboard
from receiptlens.sources.exports import ENTITY_TABLES, land_raw, quarantine, user_documents
from receiptlens.sources.sinks import replace_table

RAW_TABLE_NAMES = {"receipts": "raw_receipts", "users": "raw_users", "brands": "raw_brands"}
TABLE_COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType())])


def _write(name: str, df: DataFrame, out_dir: str, counts: dict[str, int]) -> DataFrame:
    written = replace_table(df, f"{out_dir.rstrip('/')}/{name}", name)
    counts[name] = written.count()
    return written


def _write_models(spark: SparkSession, entity_lines: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write and publish the raw tables, the bad lines and the typed models; their row counts."""
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        return _write(name, df, out_dir, counts)

    raw = {}
    for entity, (_, fields) in ENTITY_TABLES.items():
        raw[entity] = write(RAW_TABLE_NAMES[entity], land_raw(entity_lines[entity], fields))
    write("bad_lines", quarantine(entity_lines))
    # From the lines: landed text no longer tells the text "true" from the value true.
    write("users_clean", models.users_clean(user_documents(entity_lines["users"])))
    write("brands_clean", models.brands_clean(raw["brands"]))
    write("receipts_clean", models.receipts_clean(raw["receipts"]))
    write("items_purchased", models.items_purchased(raw["receipts"]))
    return counts


def refresh_models(spark: SparkSession, entity_lines: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write and publish the eight tables below ``out_dir``; one row per table with its row count."""
    return spark.createDataFrame(list(_write_models(spark, entity_lines, out_dir).items()), TABLE_COUNTS_SCHEMA)


def publish_all(spark: SparkSession, entity_lines: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """From export lines to every table a report needs, the monthly leaderboard included.

    Bad lines are set aside in ``bad_lines``. One row for each of the other
    tables with its row count; every run replaces all of them.
    """
    counts = _write_models(spark, entity_lines, out_dir)
    board = leaderboard(spark.table("items_purchased"), spark.table("brands_clean"))
    _write("top_brands_by_month", board, out_dir, counts)
    del counts["bad_lines"]
    return spark.createDataFrame(list(counts.items()), TABLE_COUNTS_SCHEMA)


# ---- reference SQL (DuckDB): row counts of the eight tables ----


def _refresh_sql() -> str:
    from receiptlens.plans.models import models_sql

    tables = {
        "raw_receipts": "raw_receipts",
        "raw_users": "raw_users",
        "raw_brands": "raw_brands",
        "users_clean": "users_clean",
        "brands_clean": "brands_clean",
        "receipts_clean": "receipts_clean",
        "items_purchased": "items_purchased",
    }
    counts = [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}" for name, t in tables.items()]
    counts.append(
        "SELECT 'bad_lines', CAST(count(*) AS BIGINT) FROM (SELECT doc FROM receipt_docs UNION ALL SELECT doc FROM user_docs "
        "UNION ALL SELECT doc FROM brand_docs) WHERE NOT coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false)"
    )
    return models_sql(" UNION ALL ".join(counts))


REFRESH_MODELS_SQL = _refresh_sql()
