"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the stage
before it kept. Its result is written to the shared work folder and read back,
so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm import mixing, packing, queries, repeated_passages, simhash, toxicity
from receiptlens.llm.tables import stored


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, does not reject."""
    scores = toxicity.score_toxicity(docs, queries.toxicity_model(docs, source_dir))
    rejected = scores.filter("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_distance=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages of 400 bytes that occur twice; documents of which nothing is left go."""
    cut = repeated_passages.remove_repeated_passages(docs, length=400)
    # A cut may divide a character; what is left of it is dropped.
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = F.col("n_removed") > 0
    kept = cut.filter(~changed | (F.octet_length("kept") > 0)).withColumn("text", F.when(changed, left).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, laid out in full windows."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus-" + name.replace(" ", "-"))
    return docs
