"""Tables read as complete versions, whatever happens while they are written."""

import pytest
from pyspark.sql import functions as F

from receiptlens.sources.snapshots import Snapshots


def newest(df):
    return df.groupBy("key").agg(F.max("value").alias("value"))


def contents(table):
    return {row.key: row.value for row in table.read().collect()}


def test_a_run_that_stops_leaves_the_table_readable(spark, scratch):
    table = Snapshots(spark, f"{scratch}/table")
    assert table.read() is None
    first = table.replace(spark.createDataFrame([(1, "a")], "key long, value string"))
    broken = spark.range(9).select("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made up for the test"))).alias("value"))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace(broken)
    assert contents(Snapshots(spark, table.path)) == {1: "a"}
    # New columns, and rows taken from the table itself.
    table.replace(table.read().withColumn("more", F.lit(2)))
    again = Snapshots(spark, table.path)
    assert again.read().collect() == [(1, "a", 2)]
    assert first.collect() == [(1, "a")]
    assert len(again.unused_folders()) >= 1


def test_reading_stays_cheap_after_many_steps(spark, scratch, monkeypatch):
    monkeypatch.setattr("receiptlens.sources.snapshots.MERGED_PARTS", 3)
    table = Snapshots(spark, f"{scratch}/table")
    expected = {}
    for step in range(30):
        rows = [(step % 7, step), (step, 5)]
        for key, value in rows:
            expected[key] = max(value, expected.get(key, value))
        assert table.add(step, spark.createDataFrame(rows, "key long, value long").coalesce(1), newest)
        assert not table.add(step, spark.createDataFrame([(0, 99)], "key long, value long"), newest)
    fresh = Snapshots(spark, table.path)
    assert len(fresh.version().parts) <= 2 * 4
    assert fresh.version().number == 29
    assert {row.key: row.value for row in newest(fresh.read()).collect()} == expected


def test_a_stop_while_parts_are_merged_loses_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr("receiptlens.sources.snapshots.MERGED_PARTS", 2)
    table = Snapshots(spark, f"{scratch}/table")
    table.add(0, spark.createDataFrame([(1, 1)], "key long, value long"), newest)
    calls = []

    def stops(df):
        calls.append(df)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return newest(df)

    with pytest.raises(RuntimeError, match="stopped"):
        table.add(1, spark.createDataFrame([(1, 3), (2, 1)], "key long, value long"), stops)
    fresh = Snapshots(spark, table.path)
    assert contents(fresh) == {1: 1}
    assert fresh.add(1, spark.createDataFrame([(1, 3), (2, 1)], "key long, value long"), newest)
    assert contents(fresh) == {1: 3, 2: 1}
