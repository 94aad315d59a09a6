"""Streams survive stops and any arrival order, and end equal to the batch jobs.

The line files are written from the given tables into a scratch folder one
file at a time, so a stream can be stopped and resumed between them.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.sources.snapshots import Snapshots
from receiptlens.streaming import ingest, leaderboard_refresh, upsert
from receiptlens.streaming.sources import read_line_stream


def split_into_files(source: str, table: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    rows = pq.read_table(f"{source}/{table}.parquet")
    n = rows.num_rows
    order = list(range(parts))
    if reverse:
        order.reverse()
    paths = []
    for i in order:
        chunk = rows.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/{table}-{i:03d}.parquet"
        paths.append((path, chunk))
    return paths


def land(paths, upto):
    for path, chunk in paths[:upto]:
        pq.write_table(chunk, path)


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_ingest_resumes_without_loss_or_duplicates(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = split_into_files(source, "receipt_docs", landing, 4)
    root = f"{scratch}/out"
    land(files, 2)
    stream = read_line_stream(spark, landing, "receipt_docs-*.parquet", max_files_per_trigger=1)
    ingest.run_ingest(spark, stream, root)
    land(files, 4)
    stream = read_line_stream(spark, landing, "receipt_docs-*.parquet", max_files_per_trigger=1)
    got = ingest.run_ingest(spark, stream, root)
    expected = jobs.receipts_clean(spark, source).select(*got.columns[2:])
    assert got.count() == expected.count()
    assert same_rows(got.drop("src_file", "line_no"), expected)
    assert got.groupBy("src_file", "line_no").count().filter(F.col("count") > 1).count() == 0
    bad = spark.read.parquet(f"{root}/bad_lines").drop("batch_id")
    assert same_rows(bad, jobs.quarantine_bad_lines(spark, source).filter(F.col("entity") == "receipts"))


@pytest.mark.parametrize("reverse", [False, True])
def test_receipt_upsert_is_order_independent(spark, data_dir, scratch, reverse):
    source = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = split_into_files(source, "receipt_docs", landing, 3, reverse=reverse)
    root = f"{scratch}/out"
    land(files, 1)
    upsert.run_receipts_upsert(spark, read_line_stream(spark, landing, "receipt_docs-*.parquet", 1), root)
    land(files, 3)
    got = upsert.run_receipts_upsert(spark, read_line_stream(spark, landing, "receipt_docs-*.parquet", 1), root)
    assert same_rows(got, jobs.receipts_latest(spark, source))


def test_user_upsert_replay_changes_nothing(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    root = f"{scratch}/out"
    first = upsert.run_users_upsert(spark, read_line_stream(spark, source, "user_docs.parquet"), root).collect()
    # A second stream over the same lines with a fresh checkpoint replays every line.
    upsert.run_users_upsert(spark, read_line_stream(spark, source, "user_docs.parquet"), root + "/../out").collect()
    again = upsert.USERS.read(spark, f"{root}/users_latest")
    assert sorted(map(repr, first)) == sorted(map(repr, again.collect()))
    assert same_rows(again, jobs.users_latest(spark, source))


def test_upsert_of_many_batches_is_merged_on_the_way(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr("receiptlens.sources.snapshots.MERGED_PARTS", 2)
    source, landing, table = f"{data_dir}/odd", f"{scratch}/landing", f"{scratch}/out/receipts_latest"
    os.makedirs(landing)
    land(split_into_files(source, "receipt_docs", landing, 6, reverse=True), 6)
    got = upsert.run_receipts_upsert(spark, read_line_stream(spark, landing, "receipt_docs-*.parquet", 1), f"{scratch}/out")
    assert same_rows(got, jobs.receipts_latest(spark, source))
    version = Snapshots(spark, table).version()
    assert (version.step, [part.merges for part in version.parts]) == (5, [2, 1])


def test_leaderboard_refresh_equals_batch(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr("receiptlens.sources.snapshots.MERGED_PARTS", 2)
    source, landing = f"{data_dir}/odd", f"{scratch}/landing"
    os.makedirs(landing)
    files = split_into_files(source, "receipt_docs", landing, 4, reverse=True)
    brands = jobs.brands_clean(spark, source)
    for landed in (2, 3, 4):
        land(files, landed)
        stream = read_line_stream(spark, landing, "receipt_docs-*.parquet", 1)
        got = leaderboard_refresh.run_leaderboard_refresh(spark, stream, brands, f"{scratch}/out")
    assert got.collect() == jobs.top_brands_by_month(spark, source).collect()


def test_months_without_new_items_keep_their_rows(spark, data_dir, scratch):
    items = spark.read.schema(leaderboard_refresh.ITEMS)
    rows = [("2020-01-01", "A", "r1", 2), ("2020-01-01", "B", "r2", 1), ("2020-02-01", "B", "r2", 1)]
    more = [("2020-02-01", "A", "r3", 5), ("2020-02-01", "A", "r3", 5), ("2020-02-01", "B", "r2", 1)]
    for batch in (rows, more):
        new = spark.createDataFrame(batch, "purchase_month string, brand_code string, receipt_id string, quantity_purchased int")
        new = new.selectExpr("date(purchase_month) purchase_month", "brand_code", "receipt_id", "1.5bd item_price", "quantity_purchased")
        new.selectExpr("* except (item_price)", "CAST(item_price AS DECIMAL(18,4)) item_price").coalesce(1).write.mode("append").parquet(f"{scratch}/items")
        stream = spark.readStream.schema(leaderboard_refresh.ITEMS).parquet(f"{scratch}/items")
        leaderboard_refresh.run_to_end(leaderboard_refresh.rank_items(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert items.parquet(f"{scratch}/items").count() == 6
    board = Snapshots(spark, f"{scratch}/out/leaderboard").read()
    assert {(str(r.purchase_month), r.step) for r in board.collect()} == {("2020-01-01", 0), ("2020-02-01", 0), ("2020-02-01", 1)}
    sums = {(str(r.purchase_month), r.brand_code): r for r in leaderboard_refresh._summed(Snapshots(spark, f"{scratch}/out/sums").read()).collect()}
    # A receipt that comes again adds to the sums, not to the receipts.
    assert [sums["2020-02-01", brand].receipts_scanned for brand in "AB"] == [1, 1]
    assert [sums["2020-02-01", brand].items_purchased for brand in "AB"] == [10, 2]
    first = leaderboard_refresh.read_leaderboard(spark, f"{scratch}/out").filter("metric = 'Receipts Scanned'").collect()
    assert [(row.rank_1_brand, row.rank_2_brand) for row in first] == [("A", "B"), ("A", "B")]


def test_streams_read_tables_of_many_part_files(spark, data_dir, scratch):
    source, folder = f"{data_dir}/sf0.001", f"{scratch}/tables"
    for table in ("receipt_docs", "user_docs", "brand_docs"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    pairs = [
        (jobs.stream_items_purchased, jobs.items_purchased),
        (jobs.stream_receipts_upsert, jobs.receipts_latest),
        (jobs.stream_users_upsert, jobs.users_latest),
        (jobs.stream_ingest_receipts, jobs.receipts_clean),
        (jobs.stream_top_brands_refresh, jobs.top_brands_by_month),
    ]
    for stream, batch in pairs:
        expected = batch(spark, source)
        assert same_rows(stream(spark, folder).select(expected.columns), expected)


def test_leaderboard_goes_on_after_a_batch_without_items(spark, data_dir, scratch):
    source, landing = f"{data_dir}/sf0.001", f"{scratch}/landing"
    lines = pq.read_table(f"{source}/receipt_docs.parquet")
    os.makedirs(landing)
    # A made-up bad line lands first, alone.
    bad = lines.slice(0, 1).set_column(3, lines.schema.field(3), [["junk"]])
    pq.write_table(bad, f"{landing}/receipt_docs-0.parquet")
    brands = jobs.brands_clean(spark, source)
    for landed in ([], jobs.top_brands_by_month(spark, source).collect()):
        stream = read_line_stream(spark, landing, "receipt_docs-*.parquet", 1)
        assert leaderboard_refresh.run_leaderboard_refresh(spark, stream, brands, f"{scratch}/out").collect() == landed
        pq.write_table(lines, f"{landing}/receipt_docs-1.parquet")


def test_ingest_caches_no_texts(spark, data_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("the batch's texts are cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    assert jobs.stream_ingest_receipts(spark, f"{data_dir}/sf0.001").count() > 0
