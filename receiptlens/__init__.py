"""receiptlens: Spark jobs for receipt-scanning rewards data.

Raw JSON-lines exports of receipts, users and brands are landed as all-text
tables, typed into four models, matched to brands through a chain of
fallback keys, ranked into monthly brand leaderboards and audited for data
quality. Every step is a DataFrame transformation, so Catalyst plans it and
the work spreads over the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
