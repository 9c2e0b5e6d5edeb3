"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling, trained in numpy.

A word's input is a vector of its own (by hash) plus the mean of the vectors of its character sequences, so that
unseen forms of a word are recognised by their parts. Two gated recurrent layers read windows of WINDOW words in
opposite directions, attention pools their states, and a logistic unit gives the window's score. Windows overlap by
a quarter. A text scores as its highest window does, and the network learns from each text's highest window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm.labelled import fitting_rows, held_out
from timecard.llm.shingles import character_sequences, distinct_words

WINDOW, STRIDE = 32, 24
WORD_ROWS, PART_ROWS, INPUTS, STATES = 1 << 13, 1 << 14, 12, 12
# Longest character sequence, in bytes, that has a vector of its own.
PART_BYTES = 5
# At most so many labelled documents of each class are used for fitting.
DOCUMENTS_PER_CLASS = 1500
EPOCHS, BATCH, RATE = 6, 64, 0.015
# Share of the words whose own vectors are used in a training step, so that their parts have to suffice for the rest.
WORD_SEEN = 0.5
DECAY = 1e-4
CHUNK = 2048
THRESHOLD = 0.5

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def initial_weights(rng: np.random.Generator) -> Weights:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    weights = {"word": normal(INPUTS, WORD_ROWS, scale=0.05), "part": normal(INPUTS, PART_ROWS, scale=0.05),
               "attend": normal(2 * STATES, scale=0.3), "out": normal(2 * STATES, scale=0.3), "bias": normal(1, scale=0)}
    for way in "fb":
        weights |= {f"in_{way}": normal(3 * STATES, INPUTS, scale=INPUTS ** -0.5),
                    f"state_{way}": normal(3 * STATES, STATES, scale=STATES ** -0.5),
                    f"bias_{way}": normal(3 * STATES, scale=0)}
    return weights


class Windows:
    """Words of some texts as inputs: their distinct words, each one's parts, and the windows over them."""

    def __init__(self, texts: Sequence[str | None]) -> None:
        hashes, self.of_word, starts, spans, data = distinct_words(texts)
        self.word = (hashes % np.uint64(WORD_ROWS)).astype(np.int64)
        parts, self.part_word = character_sequences(data, spans, PART_BYTES)
        self.part = (parts % np.uint64(PART_ROWS)).astype(np.int64)
        self.first_part = np.searchsorted(self.part_word, np.arange(len(hashes)))
        # the first sequence counts in full, the others by their mean
        self.part_share = (1 / np.bincount(self.part_word, minlength=len(hashes)).astype(np.float32))[self.part_word]
        self.part_share[self.first_part] = 1
        words = np.diff(starts)
        counts = np.maximum(1, -(-(words - WINDOW) // STRIDE) + 1)
        self.text = np.repeat(np.arange(len(words)), counts)
        self.first = np.cumsum(counts) - counts
        number = np.arange(len(self.text)) - self.first[self.text]
        self.start = starts[self.text] + number * STRIDE
        self.length = np.minimum(starts[self.text + 1] - self.start, WINDOW)

    def inputs(self, weights: Weights, seen: np.ndarray | float = 1.0) -> np.ndarray:
        """Input vectors of the distinct words, one in each column. `seen` weighs the words' own vectors."""
        if not len(self.word):
            return np.zeros((INPUTS, 1), np.float32)
        parts = weights["part"].take(self.part, axis=1) * self.part_share
        return weights["word"].take(self.word, axis=1) * np.float32(seen) + np.add.reduceat(parts, self.first_part, axis=1)

    def steps(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of some windows by step (time first), and which of them are real words."""
        at = np.arange(WINDOW)[:, None]
        real = at < self.length[chosen]
        index = np.where(real, self.start[chosen] + at, 0)
        return (self.of_word[index] if len(self.of_word) else index), real


def _read(projected: np.ndarray, index: np.ndarray, real: np.ndarray, weights: Weights, way: str,
          keep: list | None = None) -> np.ndarray:
    """States of one recurrent layer after each step (step, state, window); the backward layer starts at the end.

    Padding keeps the state.
    """
    out = np.empty((len(index), STATES, index.shape[1]), np.float32)
    state = np.zeros(out.shape[1:], np.float32)
    matrix = weights[f"state_{way}"]
    for t in range(len(index)) if way == "f" else reversed(range(len(index))):
        word, pull = np.ascontiguousarray(projected[index[t]].T), matrix @ state
        gates = _sigmoid(word[:2 * STATES] + pull[:2 * STATES])
        update, reset = gates[:STATES], gates[STATES:]
        new = np.tanh(word[2 * STATES:] + reset * pull[2 * STATES:])
        if not real[t].all():
            update = np.where(real[t], update, np.float32(1))
        if keep is not None:
            keep.append((t, state, update, reset, new, pull[2 * STATES:]))
        state = new + update * (state - new)
        out[t] = state
    return out


def _pool(states: list[np.ndarray], real: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and logits of windows; a window without words pools to zero."""
    attend = weights["attend"].reshape(2, STATES)
    score = np.where(real, sum(np.matmul(a, s) for a, s in zip(attend, states)), np.float32(-1e9))
    share = np.exp(score - score.max(axis=0)) * real
    share /= np.maximum(share.sum(axis=0), np.float32(1e-9))
    pooled = np.concatenate([(s * share[:, None]).sum(axis=0) for s in states])
    return share, pooled, weights["out"] @ pooled + weights["bias"][0]


def _project(inputs: np.ndarray, weights: Weights, way: str) -> np.ndarray:
    """What each distinct word (one in each row) adds to a layer's gates."""
    return np.ascontiguousarray(inputs.T) @ weights[f"in_{way}"].T + weights[f"bias_{way}"]


def window_scores(windows: Windows, weights: Weights) -> np.ndarray:
    """Logits of all windows."""
    inputs = windows.inputs(weights)
    projected = {way: _project(inputs, weights, way) for way in "fb"}
    out = [np.zeros(0, np.float32)]
    for low in range(0, len(windows.text), CHUNK):
        index, real = windows.steps(np.arange(low, min(low + CHUNK, len(windows.text))))
        out.append(_pool([_read(p, index, real, weights, way) for way, p in projected.items()], real, weights)[2])
    return np.concatenate(out)


def text_scores(texts: Sequence[str | None], weights: Weights) -> np.ndarray:
    """Scores from 0 to 1 of whole texts."""
    if not len(texts):
        return np.zeros(0)
    windows = Windows(texts)
    logits = np.maximum.reduceat(window_scores(windows, weights), windows.first)
    return 1 / (1 + np.exp(-logits.astype(np.float64)))


def gradients(windows: Windows, chosen: np.ndarray, labels: np.ndarray, weights: Weights,
              seen: np.ndarray | float = 1.0) -> Weights:
    """Gradients of the mean log loss of some windows, through time."""
    index, real = windows.steps(chosen)
    inputs = windows.inputs(weights, seen)
    kept: dict[str, list] = {"f": [], "b": []}
    states = [_read(_project(inputs, weights, way), index, real, weights, way, kept[way]) for way in "fb"]
    share, pooled, logits = _pool(states, real, weights)
    error = ((_sigmoid(logits) - labels) / len(chosen)).astype(np.float32)
    grad = {"out": pooled @ error, "bias": np.array([error.sum()], np.float32)}
    on_pooled = (weights["out"][:, None] * error).reshape(2, STATES, -1)
    on_share = sum((s * p).sum(axis=1) for s, p in zip(states, on_pooled))
    on_score = share * (on_share - (share * on_share).sum(axis=0))
    grad["attend"] = np.concatenate([np.einsum("tb,thb->h", on_score, s) for s in states])
    on_inputs = np.zeros((len(index), INPUTS, len(chosen)), np.float32)
    attend = weights["attend"].reshape(2, STATES)
    for way, on_pool, toward in zip("fb", on_pooled, attend):
        matrix, carried = weights[f"state_{way}"], np.zeros((STATES, len(chosen)), np.float32)
        grad |= {f"{name}_{way}": np.zeros_like(weights[f"{name}_{way}"]) for name in ("state", "bias", "in")}
        for t, before, update, reset, new, pull in reversed(kept[way]):
            carried = carried + share[t] * on_pool + toward[:, None] * on_score[t]
            on_new = carried * (1 - update) * (1 - new * new)
            on_gates = [carried * (before - new) * update * (1 - update), on_new * pull * reset * (1 - reset)]
            on_word, on_pull = np.concatenate([*on_gates, on_new]), np.concatenate([*on_gates, on_new * reset])
            grad[f"state_{way}"] += on_pull @ before.T
            grad[f"bias_{way}"] += on_word.sum(axis=1)
            grad[f"in_{way}"] += on_word @ inputs.take(index[t], axis=1).T
            on_inputs[t] += weights[f"in_{way}"].T @ on_word
            carried = carried * update + matrix.T @ on_pull
    used = index[real]
    words = [np.bincount(used, weights=on_inputs[:, i][real], minlength=inputs.shape[1])[:len(windows.word)]
             for i in range(INPUTS)]
    grad["word"] = np.stack([np.bincount(windows.word, weights=w * seen, minlength=WORD_ROWS) for w in words])
    grad["part"] = np.stack([np.bincount(windows.part, weights=w[windows.part_word] * windows.part_share,
                                         minlength=PART_ROWS) for w in words])
    return grad


def train(texts: Sequence[str | None], labels: np.ndarray, seed: int = 3) -> Weights:
    """Fit the network (Adam). Each epoch takes every text's highest window at that time."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng)
    if not len(texts) or len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return {k: np.zeros_like(v) for k, v in weights.items()} | {
            "bias": np.array([np.log(share / (1 - share))], np.float32)}
    parts = [Windows(texts[at:at + BATCH]) for at in range(0, len(texts), BATCH)]
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        for number in rng.permutation(len(parts)):
            windows, truth = parts[number], labels[number * BATCH:(number + 1) * BATCH]
            logits = window_scores(windows, weights) + rng.random(len(windows.text)) * 1e-3
            order = np.lexsort([-logits, windows.text])
            chosen = order[windows.first]
            step += 1
            seen = rng.random(len(windows.word)) < WORD_SEEN
            for name, slope in gradients(windows, chosen, truth.astype(np.float32), weights, seen).items():
                slope = slope + DECAY * weights[name]
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                rise = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-7)
                weights[name] -= (RATE * (1 - epoch / EPOCHS) * rise).astype(np.float32)
    return weights | {"word": weights["word"] * np.float32(WORD_SEEN)}


def _scorer(weights: Weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = text_scores(part.column(2).to_pylist(), weights)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found)],
                                                 names=["doc_id", "held_out", "score"])
    return score


def fitted_weights(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train on the labelled texts of `docs` that aren't held out."""
    rows = fitting_rows(docs, labels, "toxic", DOCUMENTS_PER_CLASS)
    order = np.random.default_rng(5).permutation(len(rows))
    return train(rows["text"].to_numpy()[order].tolist(), rows["label"].to_numpy()[order])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of `docs` (doc_id, text); `labels` has doc_id and toxic (0 or 1).

    Returns doc_id, held_out (its label was kept from fitting), score (0 to 1, higher: likelier toxic) and predicted (1
    from THRESHOLD on). Null, empty and blank texts get the score of a window without words. Without labels of both
    classes, every text gets the labels' mean.
    """
    weights = fitted_weights(docs, labels)
    scored = (docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
                          F.col("text").cast("string"))
              .mapInArrow(_scorer(weights), "doc_id long, held_out boolean, score double"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of the whole documents table, learnt from the labels table."""
    return score_toxicity(*(spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels")))
