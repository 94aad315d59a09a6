"""Toxicity of whole texts by a bidirectional gated recurrent network.

A word's input is the sum of an embedding of the word and the mean embedding
of its character sequences, so unseen forms of a known word are recognized.
Only what occurs in several training texts has an embedding, whose first value
starts at how much more often toxic texts have it than chance would. Each text is cut into overlapping
windows; two recurrent layers read a window forwards and backwards, attention
pools their states, and the most toxic window decides about the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.recurrent import Adam, backward, forward, sigmoid
from receiptlens.llm.tables import id_and_bytes, map_rows, some_texts

# Half a window on each time, so every phrase of up to 17 words lies whole in some window.
WINDOW, STRIDE = 32, 16
# Words and character sequences are told apart by so many bits of their hash.
HASH_BITS = 20
BUCKETS = 1 << HASH_BITS
LEAST_TEXTS = 3
EMBEDDING, STATE = 8, 8
BATCH_BYTES = 4_000_000
THRESHOLD = 0.3
# ASCII characters that are neither letters nor digits separate words.
_PLAIN = bytes(32 if code < 128 and not chr(code).isalnum() else code for code in range(256))


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word, and of the 4- and 5-byte sequences of all words with where each word's begin."""
    text = np.frombuffer(b"<" + b"><".join(words) + b">" + bytes(4), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(ends[-1])
    value, grams = np.zeros(ends[-1], np.uint64), []
    for width in range(1, 6):
        value = value * np.uint64(0x100000001B3) + text[width - 1 : width - 1 + ends[-1]] + np.uint64(width)
        if width >= 4:
            mixed = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
            grams.append(np.where(left >= width, mixed, BUCKETS))
    # A word as a whole: the sum of its longest sequences' hashes, which depends on all its bytes.
    whole = np.add.reduceat(np.where(left >= 1, value * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(7), 0), ends - sizes)
    return (whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.stack(grams, 1).ravel(), (ends - sizes) * 2


class ToxicityModel:
    """The network's weights, training and scoring."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / shape[0] ** 0.5).astype(np.float32)

        self.weights = {
            "words": np.zeros((1, EMBEDDING), np.float32),
            "grams": np.zeros((1, EMBEDDING), np.float32),
            "attention": np.zeros(2 * STATE, np.float32),
            "output": normal(2 * STATE),
            "bias": np.full(1, -2, np.float32),
        }
        # Row of each hash in its table; row 0 is for the unknown.
        self.rows = {name: np.zeros(BUCKETS + 1, np.int32) for name in ("words", "grams")}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = normal(EMBEDDING, 3 * STATE)
            self.weights[f"{way}_gates"] = np.zeros(3 * STATE, np.float32)
            self.weights[f"{way}_again"] = normal(STATE, 3 * STATE)

    def _windows(self, texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows (0: none), and the text of each; a text has one window at least."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
        owner = np.repeat(np.arange(len(texts)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        inside = number[:, None] * STRIDE + np.arange(WINDOW)
        every = np.concatenate([np.zeros(1, np.int64), *(np.array(text, np.int64) for text in texts)])
        place = np.where(inside < sizes[owner][:, None], inside + (np.cumsum(sizes) - sizes + 1)[owner][:, None], 0)
        return every[place], owner

    def _embed(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """Inputs of the distinct words, after one row of zeros for "no word"."""
        whole, grams, starts = _features(words)
        whole, grams = self.rows["words"][whole], self.rows["grams"][grams]
        sizes = np.maximum(1, np.add.reduceat(grams > 0, starts, dtype=np.int64))
        summed = np.add.reduceat(self.weights["grams"][grams], starts)
        inputs = self.weights["words"][whole] + summed / sizes[:, None].astype(np.float32)
        return np.concatenate([np.zeros((1, EMBEDDING), np.float32), inputs]), (whole, grams, starts, sizes)

    def _read(self, embedded: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, dict]:
        """A logit for each window, with what training needs."""
        weights, kept, states = self.weights, {}, []
        for way, order in (("ahead", windows.T), ("back", windows.T[::-1])):
            inputs = (embedded @ weights[f"{way}_in"] + weights[f"{way}_gates"])[order]
            found, kept[way] = forward(inputs, np.zeros((len(windows), STATE), np.float32), weights[f"{way}_again"])
            states.append(found if way == "ahead" else found[::-1])
        both = np.concatenate(states, axis=2)
        heed = np.where(windows.T > 0, both @ weights["attention"], -30)
        heed = np.exp(heed - heed.max(0))
        heed /= heed.sum(0)
        pooled = (heed[..., None] * both).sum(0)
        return pooled @ weights["output"] + weights["bias"], kept | {"both": both, "heed": heed, "pooled": pooled}

    def _numbered(self, texts: list[bytes]) -> tuple[list[list[int]], list[bytes]]:
        numbers: dict[bytes, int] = {}
        found = [[numbers.setdefault(word, len(numbers) + 1) for word in text.lower().translate(_PLAIN).split()] for text in texts]
        return found, list(numbers) or [b""]

    def scores(self, texts: list[bytes], block: int = 4096) -> np.ndarray:
        """The probability that each text is toxic."""
        numbered, words = self._numbered(texts)
        embedded, _ = self._embed(words)
        windows, owner = self._windows(numbered)
        logits = np.concatenate([self._read(embedded, windows[at : at + block])[0] for at in range(0, len(windows), block)])
        return sigmoid(np.maximum.reduceat(logits.astype(np.float64), np.searchsorted(owner, np.arange(len(texts)))))

    def _choose_features(self, texts: list[bytes], labels: np.ndarray, draw: np.random.Generator) -> None:
        """Give what occurs in ``LEAST_TEXTS`` texts a row in its table."""
        times = {name: np.zeros((2, BUCKETS + 1)) for name in self.rows}
        for text, label in zip(texts, labels, strict=True):
            whole, grams, _ = _features(self._numbered([text])[1])
            times["words"][int(label), np.unique(whole)] += 1
            times["grams"][int(label), np.unique(grams)] += 1
        for name, (clean, toxic) in times.items():
            both = clean + toxic
            both[BUCKETS] = 0
            kept = np.flatnonzero(both >= LEAST_TEXTS)
            self.rows[name][kept] = np.arange(1, len(kept) + 1)
            table = 0.05 * draw.standard_normal((len(kept) + 1, EMBEDDING))
            expected = both[kept] * labels.mean()
            table[1:, 0] = np.clip((toxic[kept] - expected) / np.sqrt(expected + 1) / 3, -1, 3)
            table[0] = 0
            self.weights[name] = table.astype(np.float32)

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 150, batch: int = 32, rate: float = 0.015, seed: int = 6) -> None:
        """Learn from labelled texts; the gradient goes through the deciding window of each."""
        weights, draw = self.weights, np.random.default_rng(seed)
        self._choose_features(texts, labels, draw)
        adam = Adam(weights, rate)
        of_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        for _ in range(steps):
            # Both labels have the same weight, however rare one is.
            chosen = np.concatenate([draw.choice(own, batch // len(of_label)) for own in of_label])
            numbered, words = self._numbered([texts[i] for i in chosen])
            embedded, (whole, grams, starts, sizes) = self._embed(words)
            windows, owner = self._windows(numbered)
            logits = np.concatenate([self._read(embedded, windows[at : at + 4096])[0] for at in range(0, len(windows), 4096)])
            best = np.lexsort((-logits, owner))[np.searchsorted(owner, np.arange(len(chosen)))]
            windows = windows[best]
            logits, kept = self._read(embedded, windows)
            error = ((sigmoid(logits) - labels[chosen]) / len(chosen)).astype(np.float32)
            grads = {"output": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
            back_pooled = error[:, None] * weights["output"]
            back_heed = (kept["both"] * back_pooled).sum(2)
            back_heed = kept["heed"] * (back_heed - (kept["heed"] * back_heed).sum(0))
            grads["attention"] = np.einsum("twk,tw->k", kept["both"], back_heed)
            back_both = kept["heed"][..., None] * back_pooled + back_heed[..., None] * weights["attention"]
            back_words = np.zeros_like(embedded)
            for way, part, order in (
                ("ahead", back_both[..., :STATE], windows.T),
                ("back", back_both[::-1, :, STATE:], windows.T[::-1]),
            ):
                back_inputs, grads[f"{way}_again"] = backward(part, kept[way], weights[f"{way}_again"])
                flat = back_inputs.reshape(-1, 3 * STATE)
                grads[f"{way}_gates"] = flat.sum(0)
                grads[f"{way}_in"] = embedded[order].reshape(-1, EMBEDDING).T @ flat
                np.add.at(back_words, order.ravel(), flat @ weights[f"{way}_in"].T)
            used = np.flatnonzero(np.abs(back_words[1:]).sum(1))
            grads["words"] = np.zeros_like(weights["words"])
            np.add.at(grads["words"], whole[used], back_words[used + 1])
            counts = np.diff(np.append(starts, len(grams)))[used]
            own = np.repeat(starts[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            grads["grams"] = np.zeros_like(weights["grams"])
            np.add.at(grads["grams"], grams[own], np.repeat(back_words[used + 1] / sizes[used][:, None], counts, axis=0))
            grads["words"][0] = grads["grams"][0] = 0
            adam.update(grads)


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Of each label at most ``sample / 2`` documents take part, chosen by a hash
    of their id. Null labels are left out; without examples the model calls
    every text clean.
    """
    rows = []
    for label in (0, 1):
        own = labels.filter(F.col("toxic") == label).select("doc_id").distinct()
        rows += [(text, label) for (text,) in some_texts(docs, own, sample // 2)]
    model = ToxicityModel()
    if rows:
        rows.sort()
        model.fit([text for text, _ in rows], np.array([label for _, label in rows], np.float32))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; nothing but the text takes part.

    A null or empty text is one empty window. Repeated rows each get their row.
    """

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        def judged(held: list[dict]) -> Iterator[dict]:
            for row, score in zip(held, model.scores([row["text"] for row in held]).tolist(), strict=True):
                yield {"doc_id": row["doc_id"], "score": score, "predicted": int(score >= threshold)}

        held, size = [], 0
        for row in rows:
            held.append(row)
            size += len(row["text"])
            if size >= BATCH_BYTES:
                yield from judged(held)
                held, size = [], 0
        if held:
            yield from judged(held)

    return map_rows(id_and_bytes(docs), run, "doc_id long, score double, predicted int")
