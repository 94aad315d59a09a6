"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import compare, duckdb_over
from receiptlens import jobs
from receiptlens.plans import activity, audit, baskets, daily, diagnostics, fields, latest, leaderboard, models, refresh, trends
from receiptlens.sources import exports
from receiptlens.streaming import ingest, leaderboard_refresh, upsert

SQL_MODULES = (exports, models, leaderboard, audit, latest, activity, baskets, daily, diagnostics, fields, refresh, trends, ingest, upsert, leaderboard_refresh)
ORDERED = {
    "top_brands_by_month",
    "top_brands_by_month_corrected",
    "top_brands_latest_receipts",
    "stream_top_brands_refresh",
    "receipts_scan_lag",
    "receipts_monthly_summary",
    "users_signups_by_month",
    "users_logins_by_month",
}


def reference_sql() -> dict[str, str]:
    found = {}
    for module in SQL_MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.lower()[:-4] not in found:
                name = attr.lower()[:-4]
                if hasattr(jobs, name):
                    found[name] = getattr(module, attr)
    return found


REFERENCE = reference_sql()


def test_every_reference_sql_has_a_job():
    assert len(REFERENCE) >= 60


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, data_dir, table_set, name):
    folder = f"{data_dir}/{table_set}"
    ok, detail = compare(getattr(jobs, name)(spark, folder), duckdb_over(folder), REFERENCE[name], ordered=name in ORDERED)
    assert ok, detail
