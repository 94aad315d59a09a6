"""Export files are read line by line with their place, compressed or not, in one split or many."""

import gzip
import os

from receiptlens.plans.refresh import publish_all
from receiptlens.sources.files import load_export_files, read_export_files

# Made-up lines: bad JSON, odd spaces and empty lines must come through unchanged.
LINES = ['{"_id": {"$oid": "a"}}', "", "  \ttab and \\n escape ", "ends with a return\r", "é ü 漢", "{bad", "{bad"]


def write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode()
    with (gzip.open if compress else open)(path, "wb") as file:
        file.write(data)


def found(df):
    return sorted((r.src_file, r.line_no, r.doc) for r in df.collect())


def expected(name, lines):
    return [(name, i, line) for i, line in enumerate(lines, 1)]


def test_plain_and_compressed_files_give_the_same_lines(spark, scratch):
    write(f"{scratch}/in/dt=2021-01-01/a b+c.json", LINES)
    write(f"{scratch}/in/dt=2021-01-02/z.json.gz", LINES, compress=True)
    want = expected("dt=2021-01-01/a b+c.json", LINES) + expected("dt=2021-01-02/z.json", LINES)
    assert found(read_export_files(spark, f"{scratch}/in")) == want
    assert found(read_export_files(spark, f"file://{scratch}/in/")) == want


def test_line_numbers_run_on_across_splits_of_a_file(spark, scratch):
    lines = [f"{i} " + "x" * (i % 97) for i in range(5000)]
    write(f"{scratch}/in/long.json", lines)
    write(f"{scratch}/in/short.json", LINES)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = read_export_files(spark, f"{scratch}/in")
        assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 5
        assert found(df) == expected("long.json", lines) + expected("short.json", LINES)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_files_become_published_tables(spark, scratch):
    receipt = '{"_id": {"$oid": "r"}, "purchaseDate": {"$date": 1609459200000}, "rewardsReceiptItemList": [{"brandCode": "B"}]}'
    write(f"{scratch}/in/receipts/r.json.gz", [receipt, "{bad"], compress=True)
    write(f"{scratch}/in/brands/b.json", ['{"_id": {"$oid": "b"}, "brandCode": "B"}'])
    os.makedirs(f"{scratch}/in/users")
    folders = {entity: f"{scratch}/in/{entity}" for entity in ("receipts", "users", "brands")}
    assert load_export_files(spark, folders).groupBy("entity").count().count() == 2
    lines = {entity: read_export_files(spark, folder) for entity, folder in folders.items()}
    for _ in range(2):
        counts = {r.table_name: r.n_rows for r in publish_all(spark, lines, f"{scratch}/out").collect()}
        assert len(counts) == 8 and counts["raw_receipts"] == 1 and counts["raw_users"] == 0
        assert counts["top_brands_by_month"] == spark.table("top_brands_by_month").count() == 4
    assert [(r.src_file, r.line_no) for r in spark.table("bad_lines").collect()] == [("r.json", 2)]
