"""Quality scores by a vote of the nearest labelled texts.

Texts become TF-IDF vectors of hashed byte trigrams (case and punctuation
count), and those become short latent-semantic vectors: a truncated singular
value decomposition of labelled texts gives the axes.  The labelled vectors, at
most twice ``per_label`` of them, go to every task.  There each document's
cosines with all of them are computed in blocks, and the nearest vote for their
labels, weighted by similarity.

Special cases: a text without a trigram (null, empty or very short) has no
neighbours and gets the share of label 1 among all labelled rows, as does every
text if there is no training row (0.5 without labels); rows with a null label or
text teach nothing; repeated rows are scored alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from routegraph.llm.ngrams import MARKS, trigram_counts, weighted
from routegraph.llm.training import inverse_frequencies, sample_counts

#: Weight of the mark for repetition beside a latent vector of length one.
REPEATS = 0.6


@dataclass
class QualityModel:
    """Labelled latent vectors of length one, and how to make such vectors."""

    vectors: np.ndarray
    labels: np.ndarray
    axes: np.ndarray
    idf: np.ndarray
    neighbours: int
    sharpness: float
    prior: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors with a mark for how much a text repeats itself, of length one."""
        rows = weighted(counts, self.idf) @ self.axes
        lengths = np.linalg.norm(rows, axis=1, keepdims=True)
        rows = rows / np.where(lengths > 0, lengths, 1)
        total = counts.sum(axis=1)
        alike = (counts**2).sum(axis=1) / np.maximum(total, 1) ** 2  # chance that two trigrams of the text are equal
        level = np.clip(-np.log2(np.maximum(alike, 2.0**-9)), 0, 9).round().astype(int)
        marks = REPEATS * np.eye(10, dtype=np.float32)[level] * (total > 0)[:, None]
        return np.hstack([rows, marks]).astype(np.float32) / math.sqrt(1 + REPEATS**2)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, by similarity."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosines = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1).astype(np.float64) ** self.sharpness
        total = votes.sum(axis=1)
        shares = (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.where(total > 0, np.clip(shares, 0, 1), self.prior)


def _axes(rows: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors, each divided by the root of its singular value."""
    rank = min(rank, *rows.shape)
    basis = np.random.default_rng(7).standard_normal((rows.shape[1], min(rank + 16, *rows.shape))).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, values, right = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ right[:rank].T / np.sqrt(np.maximum(values[:rank], 1e-6))).astype(np.float32)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    bins: int = 2048, per_label: int = 2500, rank: int = 64, neighbours: int = 15, sharpness: float = 4.0,
) -> QualityModel:
    """Learn from texts and the labels (0 and 1) of some of them, joined by ``id_col``.

    Frequencies come from all texts, vectors from at most ``per_label`` of each label.
    """
    labelled = labels.select(id_col, label_col)
    docs = docs.select(id_col, text_col)
    idf = inverse_frequencies(docs, text_col, bins, MARKS)
    labels, counts = sample_counts(docs, labelled, id_col, text_col, per_label, bins, MARKS)
    rows = weighted(counts, idf)
    axes = _axes(rows, rank) if len(rows) else np.zeros((bins, 1), np.float32)
    prior = labelled.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    prior = 0.5 if prior is None else prior
    model = QualityModel(rows, labels.astype(np.float64), axes, idf, neighbours, sharpness, prior)
    model.vectors = model.place(counts).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All columns of ``docs`` with ``score_col`` (0 to 1, higher: label 1 likelier).

    A column that already has that name is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = shared.value
        for batch in batches:
            for first, last, counts in trigram_counts(batch.column(at), len(own.idf), MARKS):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.score(counts))], names=[*part.schema.names, score_col])

    return docs.mapInArrow(run, StructType(list(docs.schema.fields)).add(score_col, DoubleType()))
