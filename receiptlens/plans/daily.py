"""The daily run: new export files into the current tables and the leaderboard.

A run first decides which files are new and records what each of them changes;
that record is the run's plan. Then it merges just these files into the current
tables. A run that stops on the way is finished by the next one from its plan,
so no file is lost or counted twice, and earlier files are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.plans import leaderboard as lb
from receiptlens.plans import models
from receiptlens.plans.latest import LANDING_ORDER
from receiptlens.sources.exports import BRAND_FIELDS, ENTITY_TABLES, RECEIPT_FIELDS, parse_documents, quarantine
from receiptlens.sources.sinks import replace_table
from receiptlens.sources.snapshots import Snapshots
from receiptlens.streaming.upsert import RECEIPTS, USERS, LatestTable

ITEM_LIST = "rewardsReceiptItemList"
# New files named in a filter, which lets the scan skip others; with more, the names are joined.
NAMED_FILES = 1000


def _receipts_with_items(lines: DataFrame) -> DataFrame:
    raw = parse_documents(lines, RECEIPT_FIELDS, LANDING_ORDER, models.RECEIPT_TEXT_FIELDS)
    return models.receipts_clean(raw, keep=(*LANDING_ORDER, ITEM_LIST))


def _brand_rows(lines: DataFrame) -> DataFrame:
    return models.brands_clean(parse_documents(lines, BRAND_FIELDS, LANDING_ORDER), keep=LANDING_ORDER)


COMPARED = {"receipts": RECEIPTS, "users": USERS, "brands": LatestTable(_brand_rows, "_id", "received_at", models.BRANDS_CLEAN_COLUMNS)}
# The stored receipts also keep their items, for the leaderboard.
CURRENT = COMPARED | {
    "receipts": LatestTable(_receipts_with_items, "receipt_id", "modify_date", (*models.RECEIPTS_CLEAN_COLUMNS, ITEM_LIST))
}


def file_changes(table: LatestTable, rows: DataFrame, current: DataFrame | None) -> DataFrame:
    """Per file: ids that it adds to the current table, rows that it changes, and its other ids.

    ``rows`` are typed rows of new files, ``current`` the table before them. An
    id's rows of one file are merged before its files are put in order.
    """
    order = dict.fromkeys((table.version, *LANDING_ORDER))
    row = F.struct(*order, F.struct(*table.payload).alias("content")).alias("row")

    def by_file(source: DataFrame, new: bool) -> DataFrame:
        keyed = source.filter(F.col(table.key).isNotNull())
        return keyed.groupBy(F.col(table.key).alias("id"), F.lit(new).alias("new"), "src_file").agg(
            F.max("received_at").alias("received_at"), F.max(row).alias("row")
        )

    files = by_file(rows, True)
    if current is not None:
        files = files.union(by_file(current.join(rows.select(table.key).distinct(), table.key, "left_semi"), False))
    landed = Window.partitionBy("id").orderBy("new", "received_at", "src_file")
    before = F.max("row").over(landed.rowsBetween(Window.unboundedPreceding, -1))
    compared = files.withColumn("before", before).filter("new")
    added = F.col("before").isNull()
    changed = ~added & (F.col("row") > F.col("before")) & ~F.col("row.content").eqNullSafe(F.col("before.content"))
    return compared.groupBy("src_file").agg(
        F.count_if(added).alias("n_added"), F.count_if(changed).alias("n_changed"), F.count_if(~added & ~changed).alias("n_unchanged")
    )


def _of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of ``files``; of a few files, the scan reads only what may hold them."""
    names = [name for (name,) in files.select("src_file").limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        return lines.filter(F.col("src_file").isin(names))
    return lines.join(files.select("src_file"), "src_file", "left_semi")


class DailyRefresh:
    """The current tables below ``root``, fed from export lines by entity."""

    def __init__(self, spark: SparkSession, root: str):
        self.report = Snapshots(spark, f"{root}/report")
        self.current = {entity: Snapshots(spark, f"{root}/{entity}") for entity in ENTITY_TABLES}
        # Brand lookups refuse keys on several rows, repeats included, so all brand rows are kept.
        self.brand_rows = Snapshots(spark, f"{root}/brand_rows")
        self.bad_lines = Snapshots(spark, f"{root}/bad_lines")
        self.board = f"{root}/top_brands_by_month"

    def _plan(self, lines: dict[str, DataFrame], step: int) -> bool:
        """Record the files that are new and what they change; False without any."""
        known = self.report.read()
        new = {entity: lines[entity].select("src_file").distinct() for entity in ENTITY_TABLES}
        if known is not None:
            new = {entity: files.join(known.filter(F.col("entity") == entity), "src_file", "left_anti") for entity, files in new.items()}
        if all(files.isEmpty() for files in new.values()):
            return False
        reports = []
        for entity, table in COMPARED.items():
            changes = file_changes(table, table.typed(_of_files(lines[entity], new[entity])), self.current[entity].read())
            counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_added", "n_changed", "n_unchanged")]
            reports.append(new[entity].join(changes, "src_file", "left").select(F.lit(entity).alias("entity"), "src_file", *counts))
        report = reports[0].union(reports[1]).union(reports[2])
        return self.report.add(step, report.withColumn("step", F.lit(step)), lambda rows: rows)

    def _load(self, lines: dict[str, DataFrame], step: int) -> None:
        """Merge the files of a recorded step; tables that have it already stay as they are."""
        planned = self.report.read().filter(F.col("step") == step)
        new = {entity: _of_files(lines[entity], planned.filter(F.col("entity") == entity)) for entity in ENTITY_TABLES}
        self.bad_lines.add(step, quarantine(new), lambda rows: rows)
        self.brand_rows.add(step, _brand_rows(new["brands"]), lambda rows: rows)
        for entity, table in CURRENT.items():
            self.current[entity].add(step, table.typed(new[entity]), table.merge)
        header = models.with_item_list(self.read("receipts"), "receipt_id", "user_id", "purchase_date")
        board = lb.leaderboard(models.explode_items(header, (), False), self.brand_rows.read())
        replace_table(board.withColumn("step", F.lit(step)), self.board)

    def read(self, entity: str) -> DataFrame:
        """The current table of ``receipts``, ``users`` or ``brands``, one row per id."""
        table = CURRENT[entity]
        return table.merge(self.current[entity].read()).select(*table.payload)

    def run(self, lines: dict[str, DataFrame]) -> DataFrame:
        """Finish a stopped run, load all new files, and return what each file ever loaded has changed."""
        last = self.report.version()
        step = last.step if last else -1
        board = Snapshots(self.report.spark, self.board).read()
        if last and (board is None or board.filter(F.col("step") == step).isEmpty()):
            self._load(lines, step)
        if self._plan(lines, step + 1):
            self._load(lines, step + 1)
        return self.report.read().drop("step")


# ---- reference SQL (DuckDB): the table after each line, looked at before and after each file ----

DAILY_REFRESH_SQL = models.models_sql(
    """,
versions AS (
  SELECT 'receipts' AS entity, receipt_id AS id, modify_date AS version, received_at, src_file, line_no,
         CAST(to_json(struct_pack(a := bonus_points_earned, b := bonus_points_earned_reason, c := points_earned, d := purchased_item_count,
           e := rewards_receipt_status, f := total_spent, g := user_id, h := create_date, i := date_scanned, j := finished_date,
           k := modify_date, l := points_awarded_date, m := purchase_date)) AS VARCHAR) AS content FROM receipts_clean
  UNION ALL
  SELECT 'users', user_id, last_login, received_at, src_file, line_no,
         CAST(to_json(struct_pack(a := state, b := role, c := active, d := created_date, e := last_login)) AS VARCHAR) FROM users_clean
  UNION ALL
  SELECT 'brands', json_extract_string(_id, '$."$oid"'), NULL, received_at, src_file, line_no,
         CAST(to_json(struct_pack(a := barcode, b := "brandCode", c := category, d := "categoryCode", e := json_extract_string(cpg, '$."$id"."$oid"'),
           f := json_extract_string(cpg, '$."$ref"'), g := "topBrand", h := name)) AS VARCHAR) FROM raw_brands),
placed AS (SELECT *, strftime(coalesce(version, TIMESTAMP '1000-01-01'), '%Y%m%d%H%M%S%f') || strftime(CAST(received_at AS TIMESTAMP), '%Y%m%d%H%M%S%f')
             || src_file || lpad(CAST(line_no AS VARCHAR), 12, '0') AS place FROM versions WHERE id IS NOT NULL),
states AS (SELECT *, arg_max(content, place) OVER (PARTITION BY entity, id ORDER BY received_at, src_file, line_no ROWS UNBOUNDED PRECEDING) AS now FROM placed),
after_file AS (SELECT entity, id, received_at, src_file, arg_max(now, line_no) AS now FROM states GROUP BY ALL),
compared AS (SELECT *, lag(now) OVER (PARTITION BY entity, id ORDER BY received_at, src_file) AS before FROM after_file),
files AS (SELECT DISTINCT 'receipts' AS entity, src_file FROM receipt_docs UNION ALL SELECT DISTINCT 'users', src_file FROM user_docs
          UNION ALL SELECT DISTINCT 'brands', src_file FROM brand_docs)
SELECT entity, src_file, count(id) FILTER (WHERE before IS NULL) AS n_added, count(id) FILTER (WHERE before <> now) AS n_changed,
       count(id) FILTER (WHERE before = now) AS n_unchanged FROM files LEFT JOIN compared USING (entity, src_file) GROUP BY 1, 2"""
)
