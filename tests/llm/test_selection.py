"""Source mixing and URL rules against plain versions, and the whole pipeline."""

from collections import defaultdict

import pytest

from receiptlens.llm import mixing, url_rules
from receiptlens.llm.queries import URL_RULES


def plain_targets(sizes: dict, share: float = 1.5, epochs: float = 2.0) -> dict:
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    targets, left = {}, share * sum(sizes.values())
    while True:
        level = left / max(1, sum(weights[source] for source in sizes if source not in targets))
        over = [s for s in sizes if s not in targets and level * weights[s] > epochs * sizes[s]]
        if not over:
            return targets | {s: level * weights[s] for s in sizes if s not in targets}
        for source in over:
            targets[source] = epochs * sizes[source]
            left -= targets[source]


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_mix_meets_its_targets(spark, data_dir, table, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_DOCUMENTS", 30)
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet")
    rows = mixing.mix(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    targets = plain_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(abs(taken[source] - targets[source]) <= 1 for source in sizes)
    assert sorted(mixing.mix(docs.repartition(7)).collect(), key=str) == sorted(rows, key=str)
    words = defaultdict(int)
    for row in mixing.mixed_documents(docs).collect():
        words[row.doc_id] += len((row.text or "").split())
    assert {row.doc_id: row.taken for row in rows if row.taken} == {doc: n for doc, n in words.items() if n}


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


def test_listed_rules_decide_by_the_longest(spark):
    expected = {
        "http://a.org/x": ("a.org", "/x", "org/", "allow"),
        "https://www.Example.ORG/es/1?q=/en/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.com/fr/://x/de/": ("b.com", "/fr/://x/de/", "com/fr/", "allow"),
        "http://c.org?x": ("c.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in expected], "url string, verdict string")
    found = url_rules.judge_urls(pages.union(pages), URL_RULES).collect()
    assert len(found) == 2 * len(expected)
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in found} == expected
    assert url_rules.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_mined_rules_decide_the_rest(spark):
    urls = [f"http://h{i}.example.com/{part}/{i}" for i in range(60) for part in ("de", "fr")]
    pages = spark.createDataFrame([(url,) for url in [*urls, "http://x.net/de/9", "http://x.net/fr/9", "http://x.net/it/9"]], "url string")
    found = {row.url: row.verdict for row in url_rules.judge_urls(pages, URL_RULES, min_support=0.1).collect()}
    assert [found[f"http://x.net/{part}/9"] for part in ("de", "fr", "it")] == ["block", "allow", "allow"]


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, f"{data_dir}/sf0.001").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.count() > 0.6 * before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/sf0.001")
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == {row.doc_id for row in docs.collect()}
