"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

EXPORT_TABLES = ("receipt_docs", "user_docs", "brand_docs")


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the export-line tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _number(text: str) -> str:
    """JSON numbers are equal by value: 1.10 is 1.1."""
    return str(Decimal(text).normalize() + 0)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", float(f"{v:.12g}"))
    if isinstance(v, int):
        return ("dec", Decimal(v).normalize() if v != 0 else Decimal(0))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, str):
        s = v.strip()
        if s[:1] in "{[":
            try:
                return ("json", json.dumps(json.loads(s, parse_float=_number, parse_int=_number), sort_keys=True, default=str))
            except ValueError:
                pass
        return v
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """True when the Spark rows equal the DuckDB rows (as a multiset unless ``ordered``)."""
    got = normalize(spark_df.collect())
    res = con.execute(sql)
    want = normalize(res.fetchall())
    if len(spark_df.columns) != len(res.description):
        return False, f"columns {spark_df.columns} vs {[d[0] for d in res.description]}"
    if ordered:
        ok = got == want
    else:
        ok = Counter(got) == Counter(want)
    if ok:
        return True, f"{len(got)} rows"
    extra = list((Counter(got) - Counter(want)).elements())[:3]
    missing = list((Counter(want) - Counter(got)).elements())[:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; only spark: {extra}; only duckdb: {missing}"
