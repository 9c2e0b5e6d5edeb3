"""Quality of whole texts by nearest-neighbour voting in a latent-semantic space.

A text is its counts of hashed three-byte sequences, damped, weighted by rarity and scaled to length one, beside the
share of its words that repeat the word before, which no count of sequences shows. A truncated
singular value decomposition of labelled texts gives a space of DIMENSIONS. The labelled vectors go to every task, which
computes their exact cosines with all of its documents in blocks; the NEIGHBOURS closest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm.labelled import fitting_rows, held_out
from timecard.llm.shingles import joined_bytes, word_hashes

FEATURES = 4096
DIMENSIONS = 48
NEIGHBOURS = 15
# Similarities count with this power, so that the closest neighbours weigh most.
SHARPNESS = 8
# At most so many labelled documents of each class are used; this also bounds what every task receives.
DOCUMENTS_PER_CLASS = 1500
BLOCK = 128
THRESHOLD = 0.3


def text_features(texts: Sequence[str | None]) -> np.ndarray:
    """Damped counts of hashed three-byte sequences, one row for each text; texts under three bytes have none.

    The last column is the share of repeated words, in proportion to the length of the rest of the row.
    """
    data, starts = joined_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, (low, high) in enumerate(zip(starts[:-1], starts[1:] - 1)):
        own = data[low:high].astype(np.uint32)
        code = own[:-2] * np.uint32(65536) + own[1:-1] * np.uint32(256) + own[2:]
        place = (code * np.uint32(2654435761)) >> np.uint32(20)
        out[row] = np.bincount(place, minlength=FEATURES)
    out = np.log1p(out)
    words, at = word_hashes(texts)
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
    again = np.append(again, again[-1])
    share = (again[np.maximum(at[1:] - 1, at[:-1])] - again[at[:-1]]) / np.maximum(at[1:] - at[:-1], 1)
    out[:, -1] = 0
    out[:, -1] = share * np.sqrt((out * out).sum(axis=1))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), np.float32(1e-9))


class NeighbourVote:
    """Labelled latent-semantic vectors and what maps texts to their space."""

    def __init__(self, texts: Sequence[str | None], labels: np.ndarray, seed: int = 5) -> None:
        counts = np.concatenate([text_features(texts[at:at + BLOCK]) for at in range(0, len(texts), BLOCK)]
                                or [np.zeros((0, FEATURES), np.float32)])
        self.mean = float(labels.mean()) if len(labels) else 0.5
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(1)
        weighted = _unit(counts * self.rarity)
        # randomised range finder with power steps, then a small exact decomposition
        basis = np.random.default_rng(seed).standard_normal((FEATURES, DIMENSIONS + 16)).astype(np.float32)
        for _ in range(4):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        _, _, rotate = np.linalg.svd(weighted @ basis, full_matrices=False)
        self.axes = (basis @ rotate.T)[:, :DIMENSIONS]
        self.vectors, self.labels = _unit(weighted @ self.axes), labels.astype(np.float32)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Share of the neighbours' votes for label 1; texts that resemble nothing get the labels' mean."""
        out = np.full(len(texts), self.mean)
        near = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts) if near else 0, BLOCK):
            rows = _unit(_unit(text_features(texts[at:at + BLOCK]) * self.rarity) @ self.axes)
            cosines = rows @ self.vectors.T
            best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.maximum(np.take_along_axis(cosines, best, axis=1), 0).astype(np.float64) ** SHARPNESS
            total = votes.sum(axis=1)
            known = total > 1e-12
            out[at:at + BLOCK][known] = (votes * self.labels[best]).sum(axis=1)[known] / total[known]
        return np.clip(out, 0, 1)


def _scorer(model: NeighbourVote) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(model.scores(part.column(2).to_pylist()))],
                    names=["doc_id", "held_out", "score"])
    return score


def fitted_vote(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """Learn from the labelled texts of `docs` that aren't held out."""
    rows = fitting_rows(docs, labels, "quality", DOCUMENTS_PER_CLASS)
    return NeighbourVote(rows["text"].tolist(), rows["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of `docs` (doc_id, text); `labels` has doc_id and quality (0 or 1).

    Returns doc_id, held_out (its label was kept from fitting), score (0 to 1, higher: likelier good) and predicted (1
    from THRESHOLD on). Null and very short texts get the mean of the labels used for fitting, or a half without any.
    """
    model = fitted_vote(docs, labels)
    scored = (docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
                          F.col("text").cast("string"))
              .mapInArrow(_scorer(model), "doc_id long, held_out boolean, score double"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the whole documents table, learnt from the labels table."""
    return score_quality(*(spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels")))
