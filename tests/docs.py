"""Builders for small export-line tables written as single Parquet files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
LINE_SCHEMA = pa.schema(
    [("src_file", pa.string()), ("line_no", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("doc", pa.string())]
)
TABLES = ("receipt_docs", "user_docs", "brand_docs")


def oid(x: str) -> dict:
    return {"$oid": x}


def date(ms: int) -> dict:
    return {"$date": ms}


def ms(*parts: int, milli: int = 0) -> int:
    """Epoch milliseconds of a UTC date-time given as (year, month, day[, hour, minute, second])."""
    return int(dt.datetime(*parts, tzinfo=UTC).timestamp()) * 1000 + milli


def lines(entity: str, docs: list, file_no: int = 0, day: str = "2021-01-01", received: dt.datetime | None = None) -> list[tuple]:
    """Rows of an export file: each doc is a dict (dumped as JSON) or raw text."""
    received = received or dt.datetime.fromisoformat(day).replace(hour=2, tzinfo=UTC)
    src = f"exports/{entity}/dt={day}/{entity}-{file_no:03d}.json"
    return [(src, i + 1, received, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]


def write_tables(folder: str, receipts: list[tuple] = (), users: list[tuple] = (), brands: list[tuple] = ()) -> str:
    """Writes the three export-line tables into ``folder`` and returns it."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in zip(TABLES, (receipts, users, brands)):
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, LINE_SCHEMA)], schema=LINE_SCHEMA)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
