"""Fill-in-the-middle examples and chats rebuilt from event logs."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from receiptlens.llm import chat_format, queries
from receiptlens.llm.fill_in_middle import Marks, Units, fill_in_middle, restored_text


def plain_example(doc_id: int, text: str) -> tuple:
    """The example built without a pattern, from the same hashed numbers."""
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in Marks()) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_and_what_they_restore(spark):
    texts = [None, "", "x", "a<P", "<P>", "in <M> the", "\n\n", "Ünḯ 🙂🙂\r\n日本語 <S", "S> <", "long " * 300_000]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(200) if i % len(texts) < 9 or i < 20]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs.union(docs.limit(0))).withColumn("restored", restored_text()).collect()
    assert sorted(found, key=str) == sorted(
        [(doc, *plain_example(doc, text or ""), text or "") for doc, text, _ in rows], key=str
    )
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_units_of_any_pattern_and_length():
    text = "two  words\nand some more "
    ends = [4, 5, 11, 15, 20, 25]
    assert Units(r"\S*\s|\S+").ends(text) == ends
    assert Units(r"\S*\s|\S+", most=4).ends(text) == ends
    with pytest.raises(ValueError, match="no unit begins at character 3"):
        Units(r"\w").ends("one two")


def test_marks_must_stay_apart():
    with pytest.raises(ValueError, match="begin inside"):
        Marks("<<", "<S>", "<M>").checked()


def test_registered_examples_restore_every_document(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = queries.fill_in_middle_examples(spark, f"{data_dir}/odd")
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert found.select("doc_id", "restored_sha256").exceptAll(texts).count() == 0
    assert found.count() == docs.count()


EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"


def replay(events: list[tuple]) -> dict:
    """Final texts by applying one event after another."""
    texts: dict = {}
    roles: dict = {}
    for conv, message, _, kind, role, text in sorted(set(events), key=lambda e: (e[2], e[3], e[5] or "")):
        key = (conv, message)
        texts[key] = (text or "") if kind in ("start", "regenerate", "edit") else texts.get(key, "") + (text or "")
        roles[key] = role or roles.get(key)
    return {key: (roles[key], text) for key, text in texts.items()}


def test_log_is_folded_like_a_replay(spark):
    # A made-up log: answers are streamed, edited and generated anew in any order, and some events arrive twice.
    dice = random.Random(5)
    events = []
    for seq in range(600):
        kind = dice.choice(["start", "delta", "delta", "delta", "edit", "regenerate"])
        role = dice.choice([None, "user", "assistant"]) if kind == "start" else None
        text = dice.choice([None, "", "a ", "b\n", "🙂", "\\", "</turn>\n", "<turn x"])
        events.append((dice.randrange(4), dice.randrange(5), seq, kind, role, text))
    events += dice.sample(events, 100)
    log = spark.createDataFrame(events, EVENTS).repartition(5)
    expected = replay(events)
    found = {(row.conv_id, row.message): (row.role, row.text) for row in chat_format.final_messages(log).collect()}
    assert found == expected
    chats = chat_format.format_chats(log).select(
        "conv_id", chat_format.read_turns(chat_format.formatted_text()).alias("turns"), chat_format.learnt_texts().alias("learnt")
    )
    for row in chats.collect():
        turns = [(role or "", text) for (conv, _), (role, text) in sorted(expected.items()) if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.learnt == [text for role, text in turns if role == "assistant"]


def test_chats_of_odd_events(spark):
    # Made-up events with nulls wherever a log may have them, and a column that is not part of one.
    rows = [(None, None, None, None, None, None, 1), (1, 1, None, None, "a >\n b", "x", 2), (1, None, 3, "edit", None, "y", 3)]
    log = spark.createDataFrame(rows, EVENTS + ", segments int")
    turns = chat_format.read_turns(chat_format.formatted_text())
    found = {row.conv_id: [tuple(t) for t in row.turns] for row in chat_format.format_chats(log).select("conv_id", turns.alias("turns")).collect()}
    assert found == {None: [("", "")], 1: [("", "y"), ("a >\n b", "x")]}
    assert chat_format.format_chats(log.limit(0)).count() == 0
