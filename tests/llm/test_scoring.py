"""Repetition counts against brute force; trained models on held-out rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from receiptlens.llm import language_model, recurrent, recurrent_lanes, repetition, toxicity
from receiptlens.llm.recurrent import Adam
from receiptlens.llm.suffix_arrays import common_prefixes, suffix_array


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for size in (0, 1, 2, 3, 40, 300):
        for most in (1, 2, 5000):
            text = [rng.randrange(most) for _ in range(size)]
            text[size // 2 : size // 2 + size // 4] = text[: size // 4]
            order = suffix_array(np.array(text, np.int64))
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
            shared = common_prefixes(np.array(text, np.int64), order, 7, lanes=3)
            for one, other in zip(order, order[1:], strict=False):
                pairs = zip(text[one : one + 7], text[other : other + 7], strict=False)
                differ = [i for i, (a, b) in enumerate(pairs) if a != b]
                assert shared[other] == (differ[0] if differ else min(7, size - one, size - other))


def plain_counts(text: str) -> tuple[int, ...]:
    words = "".join(c if c not in "\t\v\f\r\n" else " " for c in text).split(" ")
    words = [word for word in words if word]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_repetition_counts_match_brute_force(spark, data_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.selectExpr("doc_id + 1000000", "text"))
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in repetition.judge_repetition(docs).collect():
        counts = plain_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    assert repetition.judge_repetition(no_docs).count() == 0


def test_a_long_repeat_and_a_large_repeated_part_are_refused(spark):
    own = [f"w{i}" for i in range(2000)]
    texts = {"clean": own, "long repeat": own + own[:150], "short repeat": own + own[:50]}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts.values())], "doc_id long, text string")
    assert [row.kept for row in repetition.judge_repetition(docs).orderBy("doc_id").collect()] == [True, False, True]


def test_toxicity_of_held_out_texts(spark, data_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = toxicity.train(docs, labels.filter(~held_out))
    judged = toxicity.score_toxicity(docs, model).join(labels.filter(held_out), "doc_id").collect()
    right = sum(row.predicted == row.toxic for row in judged)
    caught = [row.predicted for row in judged if row.toxic]
    assert right > 0.95 * len(judged) and sum(caught) > 0.75 * len(caught)
    assert all(0 <= row.score <= 1 for row in toxicity.score_toxicity(odd_docs, model).collect())
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    assert toxicity.score_toxicity(odd_docs, toxicity.train(no_docs, labels)).filter("predicted = 1").count() == 0


def test_language_scores(spark, data_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.selectExpr("doc_id + 1000000", "text"))
    texts = {row.doc_id: (row.text or "") for row in docs.collect()}
    tokens = {doc: language_model.tokens_of(text.encode()) for doc, text in texts.items()}
    times = Counter(token for doc, own in tokens.items() if doc % 3 for token in own)
    size = sum(times.values()) + len(times) + 1
    gain = 0.0
    for row in language_model.score_texts(docs, docs.filter("doc_id % 3 != 0")).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in times for t in own), sum(times.values()))
        assert math.isclose(row.base_score, sum(math.log10((times[t] + 1) / size) for t in own), rel_tol=1e-9)
        gain += row.score - row.base_score
    assert gain > 0
    assert language_model.score_texts(no_docs, docs).count() == 0
    assert language_model.score_texts(odd_docs, no_docs).count() == odd_docs.count()


def test_rare_tokens_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"all w{i} w{i // 2}") for i in range(40)], "doc_id long, text string")
    whole = {row.doc_id: row for row in language_model.score_texts(docs, docs, sample=0).collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    monkeypatch.setattr(language_model, "VOCABULARY", 5)
    for row in language_model.score_texts(docs, docs, sample=0).collect():
        assert row.n_known == whole[row.doc_id].n_known == 4
        assert math.isclose(row.base_score, whole[row.doc_id].base_score, rel_tol=1e-9)


def test_network_probabilities_add_up_to_one():
    model = language_model.LanguageModel(np.arange(1, 40), others=25)
    model.fit([np.array([1, 2, 3, 1, 2, 0]), np.array([5, 6, 0])] * 5)
    choices = [*range(39), language_model.VOCABULARY]
    texts = [np.array([3, token]) for token in choices]
    first = model.score([np.array([3])])[0]
    assert math.isclose(np.exp(model.score(texts) - first).sum(), 1, rel_tol=0.01)


def test_the_network_learns_from_every_training_text(spark):
    docs = spark.range(3500).selectExpr("id AS doc_id", "concat('w', id % 7, ' then w', id % 7 + 1) AS text").repartition(3)
    model = language_model.LanguageModel(np.array([3500, 3500]), others=7000)
    untrained = {name: value.copy() for name, value in model.weights.items()}
    assert language_model.fit_in_tasks(model, docs, {language_model.END: 0, b"then": 1}) == 4 * 3500
    assert all(value.shape == untrained[name].shape for name, value in model.weights.items())
    assert not np.array_equal(model.weights["again"], untrained["again"])


def test_both_recurrent_layers_agree():
    draw = np.random.default_rng(3)
    inputs, state, again, grads = (draw.standard_normal(shape).astype(np.float32) for shape in ((9, 5, 12), (5, 4), (4, 12), (9, 5, 4)))
    fresh = draw.random((9, 5)) < 0.3
    results = []
    for layer in (recurrent, recurrent_lanes):
        states, trace = layer.forward(inputs, state, again, fresh)
        results.append([states, *layer.backward(grads, trace, again, fresh)])
    for one, other in zip(*results, strict=True):
        assert np.allclose(one, other, rtol=1e-4, atol=1e-5)


def test_a_long_text_keeps_no_lane_waiting():
    model = language_model.LanguageModel(np.arange(1, 40), others=25)
    adam = Adam(model.weights, 0.005)
    model.fit([np.arange(5000) % 39, *[np.arange(10)] * 60], adam=adam)
    assert adam.times == 3


def test_every_phrase_of_17_words_lies_in_one_window():
    windows, _ = toxicity.ToxicityModel()._windows([list(range(1, 201))])
    for first in range(1, 185):
        assert any({first, first + 16} <= set(window) for window in windows.tolist())
