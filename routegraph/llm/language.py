"""Language identification by the nearest of several centroids per language.

A text is a vector of TF-IDF weights of its hashed byte trigrams, letters only,
and has length one.  Each language is described by a few centroids that k-means
with cosines finds among its training texts; a text gets the language of the
centroid with the highest cosine.  Texts further from every centroid than
``farthest`` (one minus the cosine) are rejected as ``und``.

Special cases: a text that is null or has no letter is ``und`` with score 0; a
text with letters but too short for a trigram gets the first language with score
0; rows with a null language or text teach nothing.  Without any training row,
every text is ``und``.  Repeated rows are scored alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routegraph.llm.ngrams import LETTERS, trigram_counts, weighted
from routegraph.llm.training import inverse_frequencies, sample_counts

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages, and trigram weights."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def _clusters(rows: np.ndarray, k: int, rounds: int) -> np.ndarray:
    """Centroids of unit rows by cosine; begins with rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[[np.argmin((rows @ centres.T).max(axis=1))]]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centres))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres).astype(np.float32)
    return centres


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
    bins: int = 4096, per_language: int = 1000, clusters: int = 4, rounds: int = 8,
) -> LanguageModel:
    """Learn from all rows given: frequencies from all of them, the centroids of
    each language from at most ``per_language`` texts."""
    docs = docs.select(id_col, lang_col, text_col).dropna(subset=[lang_col, text_col])
    idf = inverse_frequencies(docs, text_col, bins, LETTERS)
    labels, counts = sample_counts(docs, docs.select(id_col, lang_col), id_col, text_col, per_language, bins, LETTERS)
    rows = weighted(counts, idf)
    languages: list[str] = []
    centroids = [np.zeros((0, bins), np.float32)]
    for language in sorted(set(labels)):
        own = _clusters(rows[labels == language], clusters, rounds)
        centroids.append(own)
        languages += [language] * len(own)
    return LanguageModel(languages, np.vstack(centroids), idf)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", farthest: float | None = None
) -> DataFrame:
    """Columns ``id_col``, ``lang_pred`` and ``score``, the cosine to the nearest centroid (0 to 1)."""
    docs = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = shared.value
        bins = len(own.idf)
        for batch in batches:
            texts = batch.column(1)
            for first, last, counts in trigram_counts(texts, bins, LETTERS):
                part = texts.slice(first, last - first)
                lettered = pa.compute.match_substring_regex(part, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                if own.languages:
                    cosines = weighted(counts, own.idf) @ own.centroids.T
                    nearest, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
                    known = lettered & (1 - score <= (1 if farthest is None else farthest))
                    names = [own.languages[i] if k else UNKNOWN for i, k in zip(nearest, known)]
                else:
                    names, score = [UNKNOWN] * len(part), np.zeros(len(part))
                score = np.where(lettered, score, 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(names, pa.string()), pa.array(score)],
                    names=[id_col, "lang_pred", "score"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")
