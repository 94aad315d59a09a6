"""The daily run gives the same tables however files are divided into runs, and survives stops."""

import pytest
from pyspark.sql import functions as F

from receiptlens import jobs
from receiptlens.plans.daily import DailyRefresh
from receiptlens.sources.snapshots import Snapshots


def landed_until(lines: dict, day: str) -> dict:
    return {entity: rows.filter(F.col("received_at") < day) for entity, rows in lines.items()}


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_files_in_several_runs_and_after_a_stop(spark, data_dir, scratch, monkeypatch):
    source = f"{data_dir}/sf0.001"
    lines = jobs.entity_lines(spark, source)
    DailyRefresh(spark, f"{scratch}/daily").run(landed_until(lines, "2020-06-01"))

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        # The run has recorded its files and merged some of them when it stops.
        stopped.setattr("receiptlens.plans.daily.models.with_item_list", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            DailyRefresh(spark, f"{scratch}/daily").run(landed_until(lines, "2020-12-01"))
    daily = DailyRefresh(spark, f"{scratch}/daily")
    report = daily.run(lines)
    assert same_rows(report, jobs.daily_refresh(spark, source))
    for entity, latest in (("receipts", jobs.receipts_latest), ("users", jobs.users_latest)):
        expected = latest(spark, source)
        assert same_rows(daily.read(entity).select(expected.columns), expected)
        assert report.filter(F.col("entity") == entity).agg(F.sum("n_added")).first()[0] == expected.count()
    board = Snapshots(spark, daily.board).read().drop("step").orderBy("purchase_month", "metric")
    assert same_rows(board, jobs.top_brands_latest_receipts(spark, source))
    bad = jobs.quarantine_bad_lines(spark, source)
    assert same_rows(daily.bad_lines.read(), bad)
    versions = daily.report.version().number, Snapshots(spark, daily.board).version().number
    assert same_rows(daily.run(lines), report)
    assert versions == (daily.report.version().number, Snapshots(spark, daily.board).version().number)
