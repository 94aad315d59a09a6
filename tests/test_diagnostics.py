"""Diagnostics without an exact SQL statement, checked against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.plans import diagnostics, leaderboard, models
from receiptlens.plans.diagnostics import approx_receipts


@pytest.mark.parametrize("table_set,hot_key_edges", [("sf0.01", None), ("odd", None), ("sf0.01", 3)])
def test_brand_clusters_match_union_find(spark, data_dir, table_set, hot_key_edges):
    folder = f"{data_dir}/{table_set}"
    brands = models.with_cpg_id(jobs.brands_clean(spark, folder)).select("_id", "barcode", "cpg_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for b in brands:
        if b["_id"] is None:
            continue
        parent.setdefault(b["_id"], b["_id"])
        for key in (("barcode", b.barcode), ("cpg", b.cpg_id)):
            if key[1] is None:
                continue
            other = first_by_key.setdefault(key, b["_id"])
            ra, rb = find(other), find(b["_id"])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    if hot_key_edges is None:
        clusters = jobs.brand_key_clusters(spark, folder)
    else:
        # A tiny threshold makes the shared keys hot, so the salted join path runs.
        clusters = diagnostics.brand_key_clusters(jobs.brands_clean(spark, folder), hot_key_edges=hot_key_edges)
    got = {r["_id"]: (r.cluster_id, r.cluster_size) for r in clusters.collect()}
    assert got == expected


def test_approx_receipts_within_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r.purchase_month, r.brand_code): r.receipts_scanned for r in jobs.brand_metrics_by_month(spark, folder).collect()}
    approx = {(r.purchase_month, r.brand_code): r.approx_receipts for r in jobs.approx_brand_month_receipts(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)


def test_stored_sketches_merge_into_quarters(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    jobs.approx_brand_month_receipts(spark, folder)
    quarter = F.date_trunc("quarter", "purchase_month").alias("quarter")
    found = {row.quarter: row.approx_receipts for row in approx_receipts(spark.table("receipt_sketches"), quarter).collect()}
    items = jobs.items_purchased(spark, folder).withColumn("purchase_month", F.date_trunc("month", "purchase_date"))
    exact = {row.quarter: row.n for row in items.groupBy(quarter).agg(F.count_distinct("receipt_id").alias("n")).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[q] - exact[q]) <= max(2, 0.05 * exact[q]) for q in exact)


def test_approx_barcodes_within_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = jobs.items_distinct_barcodes(spark, folder).first().n
    approx = jobs.approx_distinct_item_barcodes(spark, folder).first().n
    assert abs(approx - exact) <= max(2, 0.03 * exact)


def test_scan_lag_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    receipts = jobs.receipts_clean(spark, folder).collect()
    lags = sorted(
        (r.date_scanned - r.purchase_date).total_seconds() / 3600.0
        for r in receipts
        if r.date_scanned is not None and r.purchase_date is not None
    )
    n = len(lags)
    for r in jobs.scan_lag_quantiles(spark, folder).collect():
        lo = sum(1 for x in lags if x < r.lag_hours - 1e-9)
        hi = sum(1 for x in lags if x <= r.lag_hours + 1e-9)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert any(math.isclose(x, r.lag_hours, rel_tol=1e-12, abs_tol=1e-9) for x in lags)


def test_resolution_paths_cover_all_items(spark, data_dir):
    folder = f"{data_dir}/odd"
    paths = jobs.brand_resolution_paths(spark, folder).collect()
    assert sum(p.n for p in paths) == jobs.items_purchased(spark, folder).count()
    assert {p.path for p in paths} <= {"own code", "barcode", "partner id", "unmatched"}
    assert leaderboard.UNMATCHED == "no matching brand"
