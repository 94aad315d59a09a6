"""Log-likelihood of whole documents under a gated recurrent language model.

Frequent tokens have a place of their own in the network. Its output softmax
has two factors: first the token's class, then the token within its class.
All other tokens form the last class, within which a token is as likely as its
count in the training texts says. The state runs on from window to window, so
a document is scored as one sequence, however long it is.

Token counts cover every training text. Those of the most frequent tokens, a
bounded number, travel with the tasks; the others are joined by token. The
network learns from every training text too: tasks train copies of it on their
own texts, and the mean of the copies goes into the next, larger round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.recurrent import Adam
from receiptlens.llm.recurrent_lanes import backward, forward
from receiptlens.llm.tables import id_and_bytes, map_rows, stored

# No word holds a line feed, so it can stand for the end of a document.
END = b"\n"
CLASSES, CLASS_SIZE = 32, 64
VOCABULARY = (CLASSES - 1) * CLASS_SIZE
STATE = 16
WINDOW = 32
LANES = 64
SCORED_LANES = 1024
BATCH_TOKENS = 2_000_000
# Tokens whose counts travel with the tasks, some 20 MB.
FREQUENT = 200_000
# Sixteenths of the training texts at which rounds of training end. The first
# rounds are short, so the copies start long ones from weights that are close.
ROUNDS = (1, 2, 4, 8, 16)


def tokens_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased, and the end token."""
    words = text.lower().split()
    words.append(END)
    return words


class LanguageModel:
    """The network over numbered tokens.

    0 is the end token, ``VOCABULARY`` stands for all tokens without a number.
    ``counts`` are those of the numbered tokens, ``others`` of the rest.
    """

    def __init__(self, counts: np.ndarray, others: int, seed: int = 8):
        draw = np.random.default_rng(seed)
        tokens = np.zeros(CLASSES * CLASS_SIZE)
        tokens[: len(counts)] = counts
        tokens[VOCABULARY] = others
        by_class = tokens.reshape(CLASSES, CLASS_SIZE)
        # Output biases start at the token frequencies, so the untrained network is the unigram model.
        within = np.log(np.maximum(by_class, 1e-3)) - np.log(np.maximum(by_class.sum(1, keepdims=True), 1e-3))
        self.weights = {
            "inputs": (0.1 * draw.standard_normal((VOCABULARY + 1, 3 * STATE))).astype(np.float32),
            "again": (draw.standard_normal((STATE, 3 * STATE)) / STATE**0.5).astype(np.float32),
            "classes": np.zeros((STATE, CLASSES), np.float32),
            "class_bias": np.log((by_class.sum(1) + 1e-3) / max(1, tokens.sum())).astype(np.float32),
            "members": np.zeros((CLASSES, STATE, CLASS_SIZE), np.float32),
            "member_bias": within.astype(np.float32),
        }

    def _windows(self, texts: list[np.ndarray], firsts: np.ndarray, lengths: np.ndarray, places: int) -> Iterator[tuple]:
        """Windows over lanes, the longest first, of documents laid end to end: tokens, those before them, documents and their starts.

        A token of -1 fills lanes that end early. Where few lanes go on, windows
        are longer than ``WINDOW``, up to as many ``places``.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        # One place more stands for all that is beyond a lane's end.
        line = np.concatenate([*texts, [-1]]).astype(np.int16)
        owners = np.append(np.repeat(np.arange(len(texts), dtype=np.int32), sizes), np.int32(0))
        begins = np.zeros(len(line), bool)
        begins[np.cumsum(sizes) - sizes] = True
        at = 0
        while at < lengths[0]:
            used = int((lengths > at).sum())
            steps = at + np.arange(min(max(WINDOW, places // used), lengths[0] - at))[:, None]
            found = np.where(steps < lengths[:used], firsts[:used] + steps, len(line) - 1)
            starts = begins[found]
            yield line[found], np.where(starts, 0, line[found - 1]), owners[found], starts
            at += len(steps)

    def _whole_texts(self, texts: list[np.ndarray]) -> Iterator[tuple]:
        """Windows over lanes that each hold whole documents; the document's number is its place in ``texts``."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        rows: list[list[int]] = [[] for _ in range(max(1, min(SCORED_LANES, len(texts))))]
        lengths = np.zeros(len(rows), np.int64)
        for doc in order.tolist():
            lane = int(lengths.argmin())
            rows[lane].append(doc)
            lengths[lane] += sizes[doc]
        by_length = np.argsort(-lengths, kind="stable")
        lengths = lengths[by_length]
        docs = np.array([doc for lane in by_length.tolist() for doc in rows[lane]])
        windows = self._windows([texts[doc] for doc in docs.tolist()], np.cumsum(lengths) - lengths, lengths, SCORED_LANES * WINDOW)
        for tokens, before, owner, starts in windows:
            yield tokens, before, docs[owner], starts

    def _equal_lanes(self, texts: list[np.ndarray]) -> Iterator[tuple]:
        """Windows over lanes of one length, so that all go on to the end; a lane may begin within a document."""
        size = sum(map(len, texts))
        length = -(-size // min(LANES, len(texts)))
        firsts = np.arange(0, size, length)
        return self._windows(texts, firsts, np.minimum(length, size - firsts), 0)

    def _run(self, windows: Iterator[tuple]) -> Iterator[tuple]:
        """Window by window: states that predict each token, the flat places of tokens in order of class, and the rest for training."""
        state = None
        for tokens, before, owner, starts in windows:
            width = tokens.shape[1]
            state = np.zeros((width, STATE), np.float32) if state is None else state[:width]
            states, trace = forward(self.weights["inputs"][before], state, self.weights["again"], starts)
            state = states[-1]
            flat = tokens.ravel()
            there = np.flatnonzero(flat >= 0)
            there = there[np.argsort((flat[there] // CLASS_SIZE).astype(np.uint8), kind="stable")]
            yield states.reshape(-1, STATE)[there], flat[there], there, owner.ravel()[there], before, starts, trace

    def _log_probabilities(self, states: np.ndarray, tokens: np.ndarray, train: dict | None = None) -> np.ndarray:
        """log P of each token's class plus log P within the class; ``tokens`` come in order of class.

        With ``train``, it gets the gradients of the summed negative result for
        the output weights and, as ``states``, for the states.
        """
        weights, rows = self.weights, np.arange(len(tokens))
        classes, members = tokens // CLASS_SIZE, tokens % CLASS_SIZE
        # A state of one more brings in the biases, and their gradients.
        wide = np.ones((len(states), STATE + 1), np.float32)
        wide[:, :STATE] = states
        logits = wide @ np.concatenate([weights["classes"], weights["class_bias"][None]])
        found = logits[rows, classes]
        np.exp(logits, out=logits)
        total = logits @ np.ones(CLASSES, np.float32)
        found -= np.log(total)
        bounds = np.searchsorted(classes, np.arange(CLASSES)).tolist()
        parts = [(number, slice(*own)) for number, own in enumerate(zip(bounds, bounds[1:], strict=False)) if own[0] < own[1]]
        # Tokens of the last class, at the end, have no member of their own.
        rows_named, members = rows[: bounds[-1]], members[: bounds[-1]]
        outputs = np.concatenate([weights["members"], weights["member_bias"][:, None]], axis=1)
        within = np.empty((len(members), CLASS_SIZE), np.float32)
        for number, own in parts:
            np.matmul(wide[own], outputs[number], out=within[own])
        found[: len(members)] += within[rows_named, members]
        np.exp(within, out=within)
        total_within = within @ np.ones(CLASS_SIZE, np.float32)
        found[: len(members)] -= np.log(total_within)
        if train is not None:
            logits /= total[:, None]
            logits[rows, classes] -= 1
            within /= total_within[:, None]
            within[rows_named, members] -= 1
            of_classes, of_outputs = wide.T @ logits, np.zeros_like(outputs)
            of_states = logits @ weights["classes"].T
            for number, own in parts:
                of_states[own] += within[own] @ weights["members"][number].T
                np.matmul(wide[own].T, within[own], out=of_outputs[number])
            train |= {"classes": of_classes[:STATE], "class_bias": of_classes[STATE], "states": of_states}
            train |= {"members": of_outputs[:, :STATE], "member_bias": of_outputs[:, STATE]}
        return found

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each text; for tokens without a number, that of their class."""
        total = np.zeros(len(texts))
        for states, tokens, _, owner, *_ in self._run(self._whole_texts(texts)):
            total += np.bincount(owner, self._log_probabilities(states, tokens), len(texts))
        return total

    def fit(self, texts: list[np.ndarray], rate: float = 0.005, adam: Adam | None = None) -> None:
        """One pass of truncated backpropagation: the state is carried on, the gradient ends at the window.

        ``adam`` goes on from earlier texts.
        """
        adam = adam or Adam(self.weights, rate)
        for states, tokens, there, _, before, starts, trace in self._run(self._equal_lanes(texts)):
            grads: dict[str, np.ndarray] = {}
            self._log_probabilities(states, tokens, grads)
            back = np.zeros((before.size, STATE), np.float32)
            back[there] = grads.pop("states")
            back_inputs, grads["again"] = backward(back.reshape(*before.shape, STATE), trace, self.weights["again"], starts)
            # The gradients of equal tokens are added up side by side.
            order = np.argsort(before, axis=None, kind="stable")
            read = before.ravel()[order]
            firsts = np.flatnonzero(np.append(True, read[1:] != read[:-1]))
            grads["inputs"] = np.zeros_like(self.weights["inputs"])
            grads["inputs"][read[firsts]] = np.add.reduceat(back_inputs.reshape(-1, 3 * STATE)[order], firsts)
            for grad in grads.values():
                grad /= before.shape[1]
            adam.update(grads)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(token binary, times)`` over all texts; each task adds up what it has before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "times"]
            )

        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens_of(text.as_py()))
                if len(counts) > FREQUENT:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    partly = id_and_bytes(texts).select("text").mapInArrow(run, "token binary, times long")
    return partly.groupBy("token").agg(F.sum("times").alias("times"))


def frequent_tokens(counts: DataFrame, most: int) -> list[tuple[int, bytes]]:
    """At most ``most`` of the most frequent tokens, in order: all above a count that few enough reach."""
    size = F.floor(F.log2("times") * 8).cast("int")
    kept, least = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        kept += row["count"]
        if kept > most:
            break
        least = row["size"]
    if least is None:
        return []
    found = [(row.times, bytes(row.token)) for row in counts.filter(size >= least).toLocalIterator()]
    return sorted(found, key=lambda pair: (-pair[0], pair[1]))


def mean_weights(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for all: the mean of the weights, each counted by the tokens it was learnt from."""
    tokens, total = 0, 0.0
    for row in rows:
        tokens += row["tokens"]
        total = total + row["tokens"] * np.frombuffer(row["weights"], np.float32).astype(np.float64)
    if tokens:
        yield {"tokens": tokens, "weights": (total / tokens).astype(np.float32).tobytes()}


def fit_in_tasks(model: LanguageModel, training: DataFrame, numbers: dict[bytes, int]) -> int:
    """Train ``model`` once on every text of ``training``; returns how many tokens it learnt from.

    ``numbers`` are those of the tokens that have one. Each task holds
    ``BATCH_TOKENS`` at a time.
    """

    def learn(rows: Iterator[dict]) -> Iterator[dict]:
        adam = Adam(model.weights, 0.005)
        held: list[np.ndarray] = []
        size = tokens = 0
        for row in rows:
            words = tokens_of(row["text"])
            held.append(np.fromiter(map(numbers.get, words, repeat(VOCABULARY)), np.int16, len(words)))
            size += len(words)
            if size >= BATCH_TOKENS:
                model.fit(held, adam=adam)
                tokens += size
                held, size = [], 0
        if held:
            model.fit(held, adam=adam)
            tokens += size
        if tokens:
            yield {"tokens": tokens, "weights": b"".join(value.tobytes() for value in model.weights.values())}

    schema, learnt, begin = "tokens long, weights binary", 0, 0
    part = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS[-1]))
    for end in ROUNDS:
        texts = id_and_bytes(training.filter((part >= begin) & (part < end)))
        copies = stored(map_rows(texts, learn, schema), "language-weights")
        for mean in mean_weights(row.asDict() for row in map_rows(copies, mean_weights, schema).collect()):
            learnt += mean["tokens"]
            flat, at = np.frombuffer(mean["weights"], np.float32), 0
            for name, value in model.weights.items():
                model.weights[name] = flat[at : at + value.size].reshape(value.shape).copy()
                at += value.size
        begin = end
    return learnt


def score_texts(docs: DataFrame, training: DataFrame, sample: int | None = None) -> DataFrame:
    """Score every text of ``docs``, learning from those of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end token), ``n_known``
    (tokens that training has), ``train_tokens``, ``base_score`` (log10 of the
    add-one unigram probability) and ``score`` (log10 of the model's). Counts and
    network learn from all training texts, unless ``sample`` says from how many
    the network does. A null or empty text has the end token only.
    Every row gets its own result; without training texts all tokens are
    unknown.
    """
    counts = stored(count_tokens(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = {token: times for times, token in frequent_tokens(counts, FREQUENT)}
    kept = [(END, frequent.pop(END, 0)), *frequent.items()]
    places = {token: place for place, (token, _) in enumerate(kept)}
    # One place more: -1 finds what holds for tokens that are joined later.
    logs = np.log10(np.array([times for _, times in kept] + [0], np.float64) + 1)
    known = np.array([times > 0 for _, times in kept] + [False])
    named = min(len(kept), VOCABULARY)
    numbers = np.append(np.minimum(np.arange(len(kept)), VOCABULARY), VOCABULARY).astype(np.int16)
    named_total = sum(times for _, times in kept[:named])
    base_size = float(np.log10(total + distinct + 1))
    rest_size = float(np.log10(total - named_total + max(0, distinct - named) + 1))
    model = LanguageModel(np.array([times for _, times in kept[:named]]), total - named_total)

    def placed(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))

    learners = training if sample is None else training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    fit_in_tasks(model, learners, {token: number for number, (token, _) in enumerate(kept[:named])})

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        row_id = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        size = 0

        def judged() -> Iterator[dict]:
            found = model.score([numbers[at] for _, at, _ in held]) / np.log(10)
            for (doc_id, at, rare), score in zip(held, found.tolist(), strict=True):
                own = logs[at]
                unnamed = at[numbers[at] == VOCABULARY]
                yield {
                    "doc_id": doc_id,
                    "n_tokens": len(at),
                    "n_known": int(known[at].sum()),
                    "base_score": float(own.sum() - len(at) * base_size),
                    "score": float(score + logs[unnamed].sum() - len(unnamed) * rest_size),
                    "rare": rare,
                }

        for row in rows:
            words = tokens_of(row["text"])
            at = placed(words)
            held.append((row["doc_id"], at, [words[place] for place in np.flatnonzero(at < 0).tolist()]))
            size += len(words)
            if size >= BATCH_TOKENS:
                for result in judged():
                    yield result | {"row_id": row_id}
                    row_id += 1
                held, size = [], 0
        if held:
            for result in judged():
                yield result | {"row_id": row_id}
                row_id += 1

    schema = "row_id long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<binary>"
    scored = stored(map_rows(id_and_bytes(docs), run, schema), "token-scores")
    rare = (
        scored.select("row_id", F.explode("rare").alias("token"))
        .join(counts, "token")
        .groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("times") + 1)).alias("_log"))
    )
    more = F.coalesce("_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
