"""Activity of users: receipts per purchase month, and how sign-up cohorts stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import utc_month_start
from receiptlens.plans.latest import LATEST_CTES_SQL
from receiptlens.plans.models import models_sql


def user_monthly_activity(latest_receipts: DataFrame) -> DataFrame:
    """Receipts, header spend and header item count per user and UTC purchase month.

    Re-sent and superseded receipts count once because the input holds one
    row per receipt id. A NULL user or NULL month is a group of its own. The
    hot account is one group per month; the partial aggregate collapses it
    on each task before the shuffle.
    """
    return latest_receipts.groupBy("user_id", utc_month_start("purchase_date").alias("purchase_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_receipts"),
        F.sum("total_spent").cast("decimal(38,4)").alias("total_spent"),
        F.sum("purchased_item_count").cast("decimal(38,4)").alias("purchased_items"),
        F.min("date_scanned").alias("first_scan"),
        F.max("date_scanned").alias("last_scan"),
    )


def signup_cohort_retention(latest_users: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per sign-up month and months since then: users who scanned a receipt, of all who signed up.

    Months are UTC calendar months; scans before the sign-up have a negative
    distance and are kept. Receipts shrink to one row per user and month before
    they meet the users, so an account with very many receipts costs no more
    than any other there.
    """
    users = latest_users.filter(F.col("created_date").isNotNull()).select(
        "user_id", utc_month_start("created_date").alias("signup_month")
    )
    active = (
        receipts.filter(F.col("date_scanned").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", utc_month_start("date_scanned").alias("_month"))
        .distinct()
    )
    since = F.months_between("_month", "signup_month").cast("int")
    n_active = active.join(users, "user_id").groupBy("signup_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    n_users = users.groupBy("signup_month").agg(F.count(F.lit(1)).alias("n_users"))
    return n_active.join(n_users, "signup_month").select(
        "signup_month", "months_since", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("retention")
    )


SIGNUP_COHORT_RETENTION_SQL = models_sql(
    LATEST_CTES_SQL
    + """,
users AS (SELECT user_id, CAST(date_trunc('month', created_date) AS DATE) AS signup_month
          FROM user_versions WHERE version_rank = 1 AND created_date IS NOT NULL),
cohorts AS (SELECT signup_month, count(*) AS n_users FROM users GROUP BY 1),
active AS (SELECT u.signup_month, date_diff('month', u.signup_month, CAST(date_trunc('month', r.date_scanned) AS DATE)) AS months_since,
                  count(DISTINCT u.user_id) AS n_active
           FROM receipts_clean r JOIN users u ON r.user_id = u.user_id WHERE r.date_scanned IS NOT NULL GROUP BY 1, 2)
SELECT signup_month, CAST(months_since AS INTEGER) AS months_since, n_users, n_active,
       CAST(n_active AS DOUBLE) / n_users AS retention FROM active JOIN cohorts USING (signup_month)"""
)

USER_MONTHLY_ACTIVITY_SQL = models_sql(
    LATEST_CTES_SQL
    + """
SELECT user_id, CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, CAST(count(*) AS BIGINT) AS n_receipts,
       CAST(sum(total_spent) AS DECIMAL(38,4)) AS total_spent, CAST(sum(purchased_item_count) AS DECIMAL(38,4)) AS purchased_items,
       min(date_scanned) AS first_scan, max(date_scanned) AS last_scan
FROM receipt_versions WHERE version_rank = 1 GROUP BY 1, 2"""
)
