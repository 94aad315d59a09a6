"""Hand-built documents for the rules the jobs must keep.

All receipts, users and brands below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from docs import date, lines, ms, oid, write_tables
from receiptlens import jobs
from receiptlens.functions import utc_month_start, whole_days_between
from receiptlens.sources.exports import is_document, parse_documents

D = Decimal


def receipt(rid, items=None, purchase=None, **extra):
    doc = {"_id": oid(rid), "userId": extra.pop("user", "u1")}
    if purchase is not None:
        doc["purchaseDate"] = date(purchase)
    if items is not None:
        doc["rewardsReceiptItemList"] = items
    doc.update(extra)
    return doc


def brand(bid, code=None, barcode=None, cpg=None, name=None):
    doc = {"_id": oid(bid)}
    if code is not None:
        doc["brandCode"] = code
    if barcode is not None:
        doc["barcode"] = barcode
    if cpg is not None:
        doc["cpg"] = {"$id": oid(cpg), "$ref": "makers"}
    if name is not None:
        doc["name"] = name
    return doc


def test_document_rule(spark):
    texts = [
        '{"a": 1}',
        '  {"a": 1}\n',
        '{"a": 1} trailing',
        '{"a": 1}{"b": 2}',
        "[]",
        '[{"a": 1}]',
        "42",
        '"text"',
        "null",
        "",
        "   ",
        '{"a": ',
        "<html><body>502</body></html>",
        "}}",
    ]
    got = spark.createDataFrame([(t,) for t in texts], "doc string").select(is_document("doc").alias("ok")).collect()
    assert [r.ok for r in got] == [True, True] + [False] * 12


def test_landing_keeps_text_and_quarantines_the_rest(spark, scratch):
    good = {"_id": oid("r1"), "bonusPointsEarned": 5, "totalSpent": "1.50", "rewardsReceiptStatus": " Finished ", "extra": 1}
    folder = write_tables(scratch, receipts=lines("receipts", [good, "not json", "[1]", good]))
    raw = jobs.land_receipts_raw(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in raw] == [1, 4]
    assert raw[0].bonusPointsEarned == "5" and raw[0].totalSpent == "1.50" and raw[0].rewardsReceiptStatus == " Finished "
    assert raw[0]["_id"] == '{"$oid":"r1"}'
    bad = jobs.quarantine_bad_lines(spark, folder).orderBy("line_no").collect()
    assert [(b.entity, b.line_no, b.doc) for b in bad] == [("receipts", 2, "not json"), ("receipts", 3, "[1]")]


def test_items_flatten_and_types(spark, scratch):
    items = [{"itemPrice": "1.23456", "quantityPurchased": 2, "barcode": "0012"}, {}, {"itemPrice": 0.5, "quantityPurchased": "3"}]
    docs = [receipt("r1", items, ms(2020, 1, 31, 23, 59, 59, milli=999)), receipt("r2", []), receipt("r3"), receipt("r4", None)]
    folder = write_tables(scratch, receipts=lines("receipts", docs))
    rows = jobs.items_purchased(spark, folder).collect()
    assert len(rows) == 3
    by_price = sorted(rows, key=lambda r: (r.item_price is None, r.item_price))
    assert by_price[0].item_price == D("0.5000") and by_price[0].quantity_purchased == 3
    assert by_price[1].item_price == D("1.2346") and by_price[1].barcode == "0012"
    assert by_price[2].item_price is None and by_price[2].quantity_purchased is None
    assert by_price[1].purchase_date == dt.datetime(2020, 1, 31, 23, 59, 59, 999000)


@pytest.mark.parametrize("bad_list", [{"a": 1}, [1, {"a": 1}], [None, "x"], "text"])
def test_item_list_that_is_not_an_array_of_objects_fails(spark, scratch, bad_list):
    folder = write_tables(scratch, receipts=lines("receipts", [receipt("r1", bad_list)]))
    with pytest.raises(PySparkException):
        jobs.items_purchased(spark, folder).collect()


def test_null_item_is_a_row_without_fields(spark, scratch):
    folder = write_tables(scratch, receipts=lines("receipts", [receipt("r1", [None, {"itemPrice": 12345678901234.5678}])]))
    assert {row.item_price is None for row in jobs.items_purchased(spark, folder).collect()} == {True, False}


ALMOST_JSON = ['{"_id":1}]', '{"_id":1}] junk', "{'_id':1}", '{"_id":"a\tb"}', '{"_id":1,"_id":2}', '{"_id":1}{"_id":2}', '{"_id":1', ""]


def test_almost_json_lines_are_set_aside_and_amounts_stay_exact(spark, scratch):
    good = '{"_id":{"$oid":"r1"},"totalSpent":12345678901234.5678,"pointsEarned":12345678.9,"rewardsReceiptItemList":[{"itemPrice":12345678901234.5678}]}'
    folder = write_tables(scratch, receipts=lines("receipts", [*ALMOST_JSON, good]))
    raw = jobs.land_receipts_raw(spark, folder).collect()
    assert [(row.line_no, row.totalSpent, row.pointsEarned) for row in raw] == [(9, "12345678901234.5678", "12345678.9")]
    assert sorted(row.doc for row in jobs.quarantine_bad_lines(spark, folder).collect()) == sorted(ALMOST_JSON)
    assert sorted(row.doc for row in spark.table("bad_receipts_lines").collect()) == sorted(ALMOST_JSON)
    assert jobs.receipts_clean(spark, folder).first().total_spent == D("12345678901234.5678")
    assert jobs.items_purchased(spark, folder).first().item_price == D("12345678901234.5678")


def test_tables_without_documents_give_no_rows(spark, scratch):
    folder = write_tables(scratch, receipts=lines("receipts", ["junk"]))
    for job in (jobs.receipts_latest, jobs.users_latest, jobs.items_latest, jobs.user_monthly_activity, jobs.stream_receipts_upsert):
        assert job(spark, folder).count() == 0
    assert jobs.stream_top_brands_refresh(spark, folder).count() == 0


def test_non_numeric_amount_fails(spark, scratch):
    folder = write_tables(scratch, receipts=lines("receipts", [receipt("r1", totalSpent="twelve")]))
    with pytest.raises(PySparkException):
        jobs.receipts_clean(spark, folder).collect()


@pytest.mark.parametrize("text", ["yes", "true"])
def test_active_must_be_boolean(spark, scratch, text):
    users = [{"_id": oid("u1"), "active": True}, {"_id": oid("u2")}, {"_id": oid("u3"), "active": text}]
    folder = write_tables(scratch, users=lines("users", users[:2]))
    assert sorted((r.user_id, r.active) for r in jobs.users_clean(spark, folder).collect()) == [("u1", True), ("u2", None)]
    folder = write_tables(scratch + "/bad", users=lines("users", users))
    with pytest.raises(PySparkException):
        jobs.users_clean(spark, folder).collect()


def _resolution_fixture(scratch):
    brands = [
        brand("b1", "ALPHA", barcode="111", cpg="m1"),
        brand("b2", "BETA", barcode="222", cpg="m2"),
        brand("b3", "BETA", barcode="222", cpg="m2"),  # shared barcode and maker: refused
        brand("b4", None, barcode="333", cpg="m4"),  # unique keys but no code: falls through
        brand("b5", "", barcode="444", cpg="m5"),  # empty code is a value
    ]
    items = [
        {"brandCode": "OWN", "barcode": "111"},
        {"barcode": "111", "rewardsProductPartnerId": "m5"},
        {"barcode": "222", "rewardsProductPartnerId": "m1"},
        {"barcode": "333", "rewardsProductPartnerId": "m1"},
        {"barcode": "444"},
        {"barcode": "999", "rewardsProductPartnerId": "m2"},
        {},
        {"brandCode": ""},
    ]
    receipts = [receipt("r1", items, ms(2021, 3, 5))]
    return write_tables(scratch, receipts=lines("receipts", receipts), brands=lines("brands", brands))


def test_resolution_chain(spark, scratch):
    folder = _resolution_fixture(scratch)
    rows = jobs.resolve_item_brands(spark, folder).collect()
    got = sorted(repr((r.barcode or "", r.brand_code, r.b1_brand_code, r.b2_brand_code, r.resolved_brand_code)) for r in rows)
    assert got == sorted(repr(t) for t in 
        [
            ("111", "OWN", "ALPHA", None, "OWN"),
            ("111", None, "ALPHA", "", "ALPHA"),
            ("222", None, None, "ALPHA", "ALPHA"),
            ("333", None, None, "ALPHA", "ALPHA"),
            ("444", None, "", None, ""),
            ("999", None, None, None, "no matching brand"),
            ("", None, None, None, "no matching brand"),
            ("", "", None, None, ""),
        ]
    )
    lookup = {r.barcode: r.brand_code for r in jobs.unique_barcode_lookup(spark, folder).collect()}
    assert lookup == {"111": "ALPHA", "333": None, "444": ""}
    partners = {r.cpg_id: r.brand_code for r in jobs.unique_partner_lookup(spark, folder).collect()}
    assert partners == {"m1": "ALPHA", "m4": None, "m5": ""}


def _leaderboard_fixture(scratch):
    brands = [brand(f"b{i}", code) for i, code in enumerate(["A", "B", "C", "D", "E", "F", "G"])]
    jan = ms(2021, 1, 15)
    items_r1 = [
        {"brandCode": "A", "itemPrice": "3.00", "quantityPurchased": 1},
        {"brandCode": "B", "itemPrice": "1.00", "quantityPurchased": 9},
        {"brandCode": "C"},  # no price: NULL spend ranks first by default
        {"brandCode": "D", "itemPrice": "1.00", "quantityPurchased": 1},
        {"brandCode": "E", "itemPrice": "1.00", "quantityPurchased": 1},
        {"brandCode": "F", "itemPrice": "1.00", "quantityPurchased": 1},
        {"brandCode": "G", "itemPrice": "0.10", "quantityPurchased": 1},
        {"itemPrice": "99.00"},
    ]
    items_r2 = [{"brandCode": "B", "itemPrice": "2.00", "quantityPurchased": 1}]
    receipts = [receipt("r1", items_r1, jan), receipt("r2", items_r2, jan), receipt("r3", [{"brandCode": "A", "itemPrice": "1"}])]
    return write_tables(scratch, receipts=lines("receipts", receipts), brands=lines("brands", brands))


def test_leaderboard_orders_nulls_ties_and_items_metric(spark, scratch):
    folder = _leaderboard_fixture(scratch)
    board = jobs.top_brands_by_month(spark, folder).collect()
    ranks = {(r.purchase_month, r.metric): [r.rank_1_brand, r.rank_2_brand, r.rank_3_brand, r.rank_4_brand, r.rank_5_brand] for r in board}
    jan = dt.date(2021, 1, 1)
    assert [r.metric for r in board[:4]] == ["Average Item Spend", "Items Purchased", "Receipts Scanned", "Total Spend"]
    assert board[-1].purchase_month is None
    assert ranks[(jan, "Total Spend")] == ["C", "A", "B", "D", "E"]
    assert ranks[(jan, "Items Purchased")] == ranks[(jan, "Total Spend")]
    assert ranks[(jan, "Receipts Scanned")] == ["B", "A", "C", "D", "E"]
    assert ranks[(jan, "Average Item Spend")] == ["C", "A", "B", "D", "E"]
    assert ranks[(None, "Total Spend")] == ["A", None, None, None, None]
    corrected = {(r.purchase_month, r.metric): r for r in jobs.top_brands_by_month_corrected(spark, folder).collect()}
    items = corrected[(jan, "Items Purchased")]
    assert [items.rank_1_brand, items.rank_2_brand] == ["B", "A"]
    spend = corrected[(jan, "Total Spend")]
    assert [spend.rank_1_brand, spend.rank_2_brand, spend.rank_3_brand] == ["A", "B", "D"]


def test_metrics_include_unmatched_and_exact_means(spark, scratch):
    folder = _leaderboard_fixture(scratch)
    m = {(r.purchase_month, r.brand_code): r for r in jobs.brand_metrics_by_month(spark, folder).collect()}
    jan = dt.date(2021, 1, 1)
    assert m[(jan, "no matching brand")].total_spend == D("99.0000")
    assert m[(jan, "B")].receipts_scanned == 2 and m[(jan, "B")].avg_spend == 1.5 and m[(jan, "B")].items_purchased == 10
    assert m[(jan, "C")].avg_spend is None and m[(jan, "C")].total_spend is None


def test_not_in_semantics(spark, scratch):
    items = [{"barcode": "1"}, {"barcode": "2"}, {"barcode": "2"}, {}]
    brands = [brand("b1", "X", barcode="1")]
    folder = write_tables(scratch, receipts=lines("receipts", [receipt("r1", items, user="u9")]), brands=lines("brands", brands))
    assert jobs.items_orphan_barcodes(spark, folder).first().n == 1
    assert jobs.items_orphan_users(spark, folder).first().n == 1
    brands.append(brand("b2", "Y"))
    folder = write_tables(scratch + "/2", receipts=lines("receipts", [receipt("r1", items)]), brands=lines("brands", brands))
    assert jobs.items_orphan_barcodes(spark, folder).first().n == 0


def test_empty_tables_give_one_row_counts(spark, scratch):
    folder = write_tables(scratch)
    assert jobs.items_row_count(spark, folder).collect()[0].n == 0
    assert jobs.items_orphan_barcodes(spark, folder).collect()[0].n == 0
    assert jobs.brands_key_cardinality(spark, folder).collect()[0].asDict() == {"n": 0, "n_ids": 0, "n_barcodes": 0}
    assert jobs.users_by_state(spark, folder).count() == 0
    assert sorted(r.source for r in jobs.reconcile_spend(spark, folder).collect()) == ["items_purchased", "receipts_clean"]
    assert jobs.scan_lag_quantiles(spark, folder).count() == 0
    assert {r.check_name: r.n for r in jobs.quality_scalar_checks(spark, folder).collect()}["items_row_count"] == 0


def test_whole_days_truncate_toward_zero(spark):
    base = dt.datetime(2020, 1, 1, 23, 0)
    pairs = [(base + dt.timedelta(hours=2), base), (base - dt.timedelta(hours=36), base), (base + dt.timedelta(hours=23), base), (base + dt.timedelta(days=3), base)]
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    assert [r.d for r in df.select(whole_days_between("a", "b").alias("d")).collect()] == [0, -1, 0, 3]


def test_month_bucket_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(ms(2021, 2, 1, 0, 0, 0),), (ms(2021, 1, 31, 23, 59, 59, milli=999),)], "m long")
        got = [r.m for r in df.select(utc_month_start(F.timestamp_millis("m")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2021, 2, 1), dt.date(2021, 1, 1)]


def test_bonus_range_is_textual(spark, scratch):
    docs = [receipt(f"r{i}", bonusPointsEarned=v) for i, v in enumerate([5, 90, 100, 750])]
    folder = write_tables(scratch, receipts=lines("receipts", docs))
    r = jobs.receipts_bonus_range(spark, folder).first()
    assert (r.min_bonus, r.max_bonus) == ("100", "90")


def test_role_shares_multiply_over_repeated_users(spark, scratch):
    users = [{"_id": oid("u1"), "role": "staff"}, {"_id": oid("u1"), "role": "staff"}, {"_id": oid("u2"), "role": "consumer"}]
    receipts = [receipt("r1", [{}, {}], user="u1"), receipt("r2", [{}], user="u2"), receipt("r3", [{}], user="ghost")]
    folder = write_tables(scratch, receipts=lines("receipts", receipts), users=lines("users", users))
    got = {r.role: (r.n, round(r.pct, 6)) for r in jobs.items_by_user_role(spark, folder).collect()}
    assert got == {"staff": (4, round(4 / 6, 6)), "consumer": (1, round(1 / 6, 6)), None: (1, round(1 / 6, 6))}


def test_latest_versions_and_tie_breaks(spark, scratch):
    v1 = receipt("r1", [{"itemPrice": "1"}], modifyDate=date(1000), rewardsReceiptStatus="SUBMITTED")
    v2 = receipt("r1", [{"itemPrice": "2"}, {"itemPrice": "3"}], modifyDate=date(2000), rewardsReceiptStatus="FINISHED")
    nover_a = receipt("r2", [], rewardsReceiptStatus="A")
    nover_b = receipt("r2", [], rewardsReceiptStatus="B")
    rows = lines("receipts", [v2, nover_a], file_no=0, day="2021-01-01") + lines("receipts", [v1, nover_b], file_no=1, day="2021-01-02")
    folder = write_tables(scratch, receipts=rows)
    latest = {r.receipt_id: r.rewards_receipt_status for r in jobs.receipts_latest(spark, folder).collect()}
    assert latest == {"r1": "FINISHED", "r2": "B"}
    assert sorted(r.item_price for r in jobs.items_latest(spark, folder).collect()) == [D("2.0000"), D("3.0000")]


def test_numbers_stay_as_written(spark):
    # Made-up documents: numbers that a parser would respell, in values, in nested values and inside texts.
    docs = {
        '{"a": 0.80, "b": 1e5, "c": {"x": [12345678.90, -0]}}': ("0.80", "1e5", '{"x":[12345678.90,-0]}'),
        '{"a": 500.0, "b": "1.0, \\"a\\": 2.0", "c": 7}': ("500.0", '1.0, "a": 2.0', "7"),
        '{"a": 5, "b": 1.5, "c": null}': ("5", "1.5", None),
        '{"a": 01.0}': None,
        '{"a": 1.0, 2.0: 3}': None,
        '{"a": 1.0} 2.0': None,
    }
    lines = spark.createDataFrame(list(enumerate(docs)), "line_no long, doc string")
    found = {row.line_no: tuple(row[1:]) for row in parse_documents(lines, ("a", "b", "c"), keep=["line_no"]).collect()}
    assert found == {i: fields for i, fields in enumerate(docs.values()) if fields}


def test_bonus_points_keep_their_decimals(spark, scratch):
    folder = write_tables(scratch, receipts=lines("receipts", ['{"_id": {"$oid": "r1"}, "bonusPointsEarned": 500.0, "pointsEarned": 1e2}']))
    row = jobs.receipts_clean(spark, folder).first()
    assert (row.bonus_points_earned, row.points_earned) == ("500.0", 100)
    assert jobs.land_receipts_raw(spark, folder).first().pointsEarned == "1e2"
