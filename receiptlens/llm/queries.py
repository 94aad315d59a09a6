"""The corpus operators applied to whole tables: ``(spark, source_dir)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm import (
    fill_in_middle,
    language_model,
    mixing,
    packing,
    repeated_passages,
    repetition,
    simhash,
    spotsigs,
    token_store,
    toxicity,
    url_rules,
)
from receiptlens.session import new_run_dir

# Sites that are allowed or blocked by name; the longest rule that fits decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_documents(spark, source_dir), shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(_documents(spark, source_dir), word_tokenizer(), with_ids=False)


def _hash_remainder(divisor: int) -> Column:
    """A fixed split of documents for learning and testing: the id's CRC-32, by remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_model(documents: DataFrame, source_dir: str) -> toxicity.ToxicityModel:
    """Learn from the labelled ones of ``documents`` outside the held-out quarter."""
    labels = documents.sparkSession.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    return toxicity.train(documents, labels.filter(_hash_remainder(4) != 2))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every document is, and which documents no label was learnt from."""
    documents = _documents(spark, source_dir)
    scores = toxicity.score_toxicity(documents, toxicity_model(documents, source_dir))
    return scores.select("doc_id", (_hash_remainder(4) == 2).alias("held_out"), "score", "predicted")


def repetition_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts of every document and whether to keep it."""
    return repetition.judge_repetition(_documents(spark, source_dir))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model of six sevenths of them."""
    documents = _documents(spark, source_dir)
    scores = language_model.score_texts(documents, documents.filter(_hash_remainder(7) != 2))
    return scores.withColumn("held_out", _hash_remainder(7) == 2)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(_documents(spark, source_dir)).drop("source")


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document once passages of 400 bytes that occur twice are gone."""
    cut = repeated_passages.remove_repeated_passages(_documents(spark, source_dir).select("doc_id", "text"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids and report what the files hold for each."""
    path = new_run_dir(spark, "token-store")
    token_store.write_tokens(_documents(spark, source_dir), path, word_tokenizer())
    return token_store.read_tokens(spark, path, with_ids=False)


def spot_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and measure how an edit and a change of document show."""
    return spotsigs.fingerprint_edits(_documents(spark, source_dir))


def fill_in_middle_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(_documents(spark, source_dir))
    restored = F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256")
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), restored
    )
