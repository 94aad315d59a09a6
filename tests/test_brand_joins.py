"""Brand lookups too large to broadcast: every job that resolves brands parses the items once."""

import pytest

from receiptlens import jobs
from receiptlens.plans import leaderboard
from receiptlens.session import written_once

JOBS = [
    "rank_by_total_spend",
    "brand_buyers_by_month",
    "rank_by_receipts",
    "resolve_item_brands",
    "top_brands_long",
    "top_brands_by_month",
    "brand_month_share",
    "brands_bought_together",
    "brand_resolution_paths",
    "rank_by_average_spend",
    "top_brands_by_month_corrected",
    "resolution_conflicts",
]


@pytest.mark.parametrize("name", JOBS)
def test_items_are_stored_before_shuffled_joins(spark, data_dir, monkeypatch, name):
    folder = f"{data_dir}/sf0.001"
    expected = sorted(map(repr, getattr(jobs, name)(spark, folder).collect()))
    stored = []

    def store(df, table):
        stored.append(table)
        return written_once(df, table)

    monkeypatch.setattr(leaderboard, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(leaderboard, "written_once", store)
    assert sorted(map(repr, getattr(jobs, name)(spark, folder).collect())) == expected
    assert stored == ["brand-lookups", "items"]


@pytest.mark.parametrize("name", JOBS)
def test_brands_are_parsed_once_and_item_lists_read_once(spark, data_dir, monkeypatch, name):
    joins = []

    def resolve(items, brands):
        joins.append(resolve_item_brands(items, brands))
        return joins[-1]

    resolve_item_brands = leaderboard.resolve_item_brands
    monkeypatch.setattr(leaderboard, "resolve_item_brands", resolve)
    getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    (joined,) = joins
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "brand_docs.parquet" not in plan
    assert plan.count("StructField(quantityPurchased") == 1
