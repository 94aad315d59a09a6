"""Plan shapes and properties that hold on any input."""

import pytest
from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.operators.lookups import left_join_unique
from receiptlens.plans.models import items_from_documents

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["items_purchased", "top_brands_by_month", "quality_scalar_checks", "receipt_item_mismatches", "items_by_user_role", "receipts_latest"],
)
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_one_generate_and_one_parse_for_items(spark, data_dir):
    text = plan_text(jobs.items_purchased(spark, f"{data_dir}/sf0.001"))
    assert text.count("posexplode") == 1
    assert text.count("parseJson(") == 1


def test_leaderboard_plans_a_top_k(spark, data_dir):
    df = jobs.top_brands_by_month(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = plan_text(df)
    assert "WindowGroupLimit" in text


def test_item_rows_equal_sum_of_list_lengths(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = jobs.land_receipts_raw(spark, folder)
    expected = raw.agg(F.sum(F.coalesce(F.json_array_length("rewardsReceiptItemList"), F.lit(0)))).first()[0]
    assert jobs.items_purchased(spark, folder).count() == expected


def test_resolution_keeps_row_count(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert jobs.resolve_item_brands(spark, folder).count() == jobs.items_purchased(spark, folder).count()


@pytest.mark.parametrize("name", ["users_by_state", "users_by_role", "brands_test_share", "receipts_scan_lag", "users_logins_by_month", "items_by_user_role"])
def test_shares_sum_to_one(spark, data_dir, name):
    total = getattr(jobs, name)(spark, f"{data_dir}/sf0.01").agg(F.sum("pct")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_ranks_have_no_gaps(spark, data_dir):
    ranked = jobs.rank_by_total_spend(spark, f"{data_dir}/sf0.01")
    per_month = ranked.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"), F.min("rank").alias("low"))
    assert per_month.filter((F.col("n") != F.col("top")) | (F.col("low") != 1)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first = jobs.top_brands_by_month(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = jobs.top_brands_by_month(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_refresh_covers_every_line_and_repeats(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.n_rows for r in jobs.refresh_models(spark, folder).collect()}
    lines = sum(jobs.entity_lines(spark, folder)[e].count() for e in ("receipts", "users", "brands"))
    assert counts["raw_receipts"] + counts["raw_users"] + counts["raw_brands"] + counts["bad_lines"] == lines
    assert spark.table("items_purchased").count() == counts["items_purchased"]
    again = {r.table_name: r.n_rows for r in jobs.refresh_models(spark, folder).collect()}
    assert again == counts


def test_lookup_broadcast_only_when_counted_small(spark, data_dir):
    from receiptlens.operators.lookups import left_join_unique

    fact = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    lookup = spark.createDataFrame([("a", "X"), ("c", "Y")], "k string, code string")
    small = left_join_unique(fact, "k", lookup, "k", [("code", "code")], max_broadcast_rows=10)
    large = left_join_unique(fact, "k", lookup, "k", [("code", "code")], max_broadcast_rows=1)
    assert "BroadcastHashJoin" in plan_text(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan_text(large)
        assert sorted(map(repr, large.collect())) == sorted(map(repr, small.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.v, r.code) for r in small.collect()) == [(1, "X"), (2, None), (3, None)]


def test_brand_spend_shares_sum_to_one_per_month(spark, data_dir):
    shares = jobs.brand_month_share(spark, f"{data_dir}/sf0.01")
    per_month = shares.groupBy("purchase_month").agg(F.sum("spend_share").alias("s")).collect()
    assert per_month and all(r.s is None or abs(r.s - 1.0) < 1e-9 for r in per_month)


def test_user_activity_counts_each_latest_receipt_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = jobs.user_monthly_activity(spark, folder).agg(F.sum("n_receipts")).first()[0]
    assert total == jobs.receipts_latest(spark, folder).count()


@pytest.mark.parametrize("score", ["receipts_scanned", "avg_spend", "total_spend"])
def test_range_numbering_equals_window(spark, data_dir, score):
    from receiptlens.plans import leaderboard as lb

    metrics = jobs.brand_metrics_by_month(spark, f"{data_dir}/sf0.01")
    ranked = lb.rank_brands(metrics, "m", score)
    order = [lb.descending(score, True), F.col("brand_code").asc()]
    by_window = lb.number_rows(lb.matched(metrics).withColumn("metric", F.lit("m")), ["purchase_month"], order)
    assert sorted(map(repr, ranked.collect())) == sorted(map(repr, by_window.select(ranked.columns).collect()))


@pytest.mark.parametrize(
    "name,parses",
    [("late_receipt_lines", 1), ("receipts_scan_lag", 1), ("receipt_item_mismatches", 1)],
)
def test_filters_on_parsed_fields_do_not_repeat_the_parse(spark, data_dir, name, parses):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    final_plan = plan_text(df).split("== Initial Plan ==")[0]
    assert final_plan.count("parseJson(") == parses


def test_latest_items_read_the_lines_once_more(spark, data_dir):
    # The lines are parsed into a stored table once; what is left to run reads only that.
    assert plan_text(jobs.items_latest(spark, f"{data_dir}/sf0.001")).count("receipt_docs.parquet") == 0


def test_rows_of_a_hot_key_are_spread(spark):
    fact = spark.range(4000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN concat('k', id) END AS key")
    lookup = spark.createDataFrame([("hot", "A"), ("k1", "B"), ("k4", None), ("other", "C")], "key string, brand string")

    def joined(**options):
        return left_join_unique(fact, "key", lookup, "key", [("brand", "found")], **options)

    expected = sorted(joined(broadcast=True).collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = joined(broadcast=False, hot_key_rows=100)
        assert sorted(shuffled.collect()) == expected
        per_task = shuffled.filter("key = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) > 4
        assert max(row["count"] for row in per_task) < 700
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_brand_joins_parse_the_items_once(spark, data_dir, monkeypatch):
    from receiptlens.plans import leaderboard

    folder = f"{data_dir}/sf0.01"
    expected = sorted(map(repr, jobs.resolve_item_brands(spark, folder).collect()))
    for limit in (200, 0):  # one lookup too large to broadcast, then both
        monkeypatch.setattr(leaderboard, "MAX_BROADCAST_ROWS", limit)
        resolved = jobs.resolve_item_brands(spark, folder)
        assert "receipt_docs.parquet" not in plan_text(resolved)
        assert "brand_docs.parquet" not in plan_text(resolved)
        assert sorted(map(repr, resolved.collect())) == expected


def test_barcode_suggestions_read_the_items_once(spark, data_dir):
    assert plan_text(jobs.unmatched_barcode_brands(spark, f"{data_dir}/sf0.001")).count("receipt_docs.parquet") == 1


def test_wrapped_ids_of_items_are_read_from_the_one_parse(spark):
    # Made-up receipts; the last one holds its wrappers as texts.
    items = '"rewardsReceiptItemList": [{"barcode": "1"}]'
    docs = [
        '{"_id": {"$oid": "a"}, "purchaseDate": {"$date": 1609459200000}, %s}' % items,
        '{"_id": {"$oid": null}, %s}' % items,
        '{"_id": "{\\"$oid\\": \\"c\\"}", "purchaseDate": "{\\"$date\\": 0}", %s}' % items,
    ]
    found = items_from_documents(spark.createDataFrame([(doc,) for doc in docs], "doc string"))
    rows = found.selectExpr("receipt_id", "unix_millis(purchase_date)").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("a", 1609459200000), (None, None), ("c", 0)], key=repr)
    plan = plan_text(found)
    assert "$[0]._id['$oid']" in plan and "$[0].purchaseDate['$date']" in plan


def test_lines_of_one_row_group_are_parsed_on_every_core(spark, tmp_path):
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    from receiptlens.sources.exports import read_export_lines, spread_lines

    # Made-up texts that do not compress, so that the file is cut into many splits.
    docs = [f"{random.Random(i).getrandbits(800):x}" for i in range(3000)]
    columns = {"src_file": ["a.json"] * 3000, "line_no": range(3000), "received_at": pa.nulls(3000, pa.timestamp("us", "UTC")), "doc": docs}
    pq.write_table(pa.table(columns), f"{tmp_path}/receipt_docs.parquet")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_export_lines(spark, str(tmp_path), "receipt_docs")
        assert lines.rdd.getNumPartitions() > cores
        spread = spread_lines(lines, min_lines_per_split=100)
        assert spread.select(F.spark_partition_id()).distinct().count() == cores
        assert sorted(row.doc for row in spread.collect()) == sorted(docs)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
