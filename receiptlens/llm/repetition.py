"""Text quality by repetition, measured on suffix arrays of words.

The suffix array of a document's words and the prefixes that neighbouring
suffixes share give, for every word, the longest repeated word sequence that
begins there. The union of their spans is the repeated part of the text. A
document is kept if neither that part nor its longest repeat is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from receiptlens.llm.suffix_arrays import common_prefixes, suffix_array
from receiptlens.llm.tables import id_and_bytes, map_rows

WINDOW_WORDS = 5
LEAST_WORDS = 10
BASE_PERCENT = 20
BATCH_WORDS = 400_000
SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double, longest_repeat long"
)


def repeats_from(texts: list[list[bytes]], limit: int) -> np.ndarray:
    """For each word of all texts: how many words from it on occur again in the same text, up to ``limit``.

    A word gets another number in each text, so no repeat spans two of them.
    """
    numbers: list[int] = []
    first = 0
    for words in texts:
        own: dict[bytes, int] = {}
        numbers += [own.setdefault(word, first + len(own)) for word in words]
        first += len(own)
    symbols = np.array(numbers, np.int64)
    if not len(symbols):
        return symbols
    order = suffix_array(symbols)
    shared = common_prefixes(symbols, order, limit)[order]
    longest = np.empty(len(symbols), np.int64)
    longest[order] = np.maximum(shared, np.append(shared[1:], 0))
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def judge_repetition(docs: DataFrame, max_share: float = 0.2, max_repeat: int = 100) -> DataFrame:
    """Count repetition in every text and decide whether to keep it.

    Repeats count from five words on. ``repeated_share`` is the share of word
    characters inside repeats and ``longest_repeat`` the words of the longest
    one (at most ``max_repeat + 1``). ``base_failed`` marks texts of fewer than
    ten words or with over 20% of words in repeated five-word windows; ``kept``
    is false for them and where a limit is exceeded. A null text has no words.
    Every row, repeated or not, is judged on its own; other columns are ignored.
    """

    def judged(rows: list[dict], texts: list[list[bytes]]) -> Iterator[dict]:
        longest = repeats_from(texts, max_repeat + 1)
        at = 0
        for row, words in zip(rows, texts, strict=True):
            text, size = row["text"], len(words)
            own = longest[at : at + size]
            at += size
            starts = np.flatnonzero(own >= WINDOW_WORDS)
            repeated = share = 0
            if len(starts):
                repeated = int(covered(starts, np.full(len(starts), WINDOW_WORDS), size).sum())
                sizes = np.fromiter(map(len, words), np.int64, size)
                share = float(sizes[covered(starts, own[starts], size)].sum() / sizes.sum())
            lines = [line for line in text.split(b"\n") if line.strip()]
            failed = size < LEAST_WORDS or 100 * repeated > BASE_PERCENT * size
            most = int(own.max(initial=0))
            yield {
                "doc_id": row["doc_id"],
                "n_words": size,
                "word_chars": len(text.translate(None, _WHITE + _CONTINUATION)),
                "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
                "n_dup_lines": len(lines) - len(set(lines)),
                "n_repeat_words": repeated,
                "base_failed": failed,
                "kept": not failed and share <= max_share and most <= max_repeat,
                "repeated_share": float(share),
                "longest_repeat": most,
            }

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        held: list[dict] = []
        texts: list[list[bytes]] = []
        size = 0
        for row in rows:
            held.append(row)
            texts.append(row["text"].split())
            size += len(texts[-1])
            if size >= BATCH_WORDS:
                yield from judged(held, texts)
                held, texts, size = [], [], 0
        yield from judged(held, texts)

    return map_rows(id_and_bytes(docs), run, SCHEMA)
