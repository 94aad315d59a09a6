import os

import pytest

ODD_TEXTS = [None, "", " \n\t", "one", "two words", "Ünï cödé ßtraße 🙂🙂 日本語", "same line\nsame line\n\nsame line", "a " * 40]


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts with nulls, repeats, ties and columns whose names clash with results."""
    rows = [(i, text, None if i % 3 else f"s{i % 2}", len(text or ""), "clash") for i, text in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, taken string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
