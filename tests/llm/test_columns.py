"""Operators keep the columns they are given, even those named like their helpers."""

from pyspark.sql import functions as F

from receiptlens.llm import mixing, repeated_passages, url_rules
from receiptlens.llm.queries import URL_RULES

HELPERS = ["_size", "_words", "_taken", "_tail", "_id", "_text_hash", "_bits", "_bytes", "_spans", "_mined", "given_x"]


def with_clashes(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in HELPERS})


def kept(df):
    return [tuple(row) for row in df.select(HELPERS).distinct().collect()]


def test_columns_named_like_helpers_stay(spark, odd_docs):
    docs, own = with_clashes(odd_docs), [tuple(f"own {name}" for name in HELPERS)]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert kept(mixed) == own
    assert sorted(map(str, mixed.select(odd_docs.columns).collect())) == sorted(map(str, mixing.mixed_documents(odd_docs).collect()))
    cut = repeated_passages.remove_repeated_passages(docs, length=20)
    assert kept(cut) == own
    plain = repeated_passages.remove_repeated_passages(odd_docs, length=20)
    assert sorted(map(str, cut.select(plain.columns).collect())) == sorted(map(str, plain.collect()))
    urls = ["http://a.org/x", "http://b.com/de/", None, "http://b.net/de/"]
    pages = with_clashes(spark.createDataFrame([(url,) for url in urls], "url string"))
    judged = url_rules.judge_urls(pages, URL_RULES)
    assert kept(judged) == own
    assert judged.count() == len(urls)
