"""Hashed counts of byte trigrams, one row for each document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from routegraph.llm.texts import slices

#: Letters keep their identity in either case; digits and punctuation become a space.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = 32
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = LETTERS[97:123]
#: Everything counts but for digits, which are all alike.
MARKS = np.arange(256, dtype=np.uint8)
MARKS[48:58] = 48


def trigram_counts(texts: pa.Array, bins: int, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Counts of the trigrams of whole texts in ``bins`` hashed bins.

    Yields the first and last (exclusive) row of a slice with a matrix of its
    counts.  ``table`` maps each byte first; runs of spaces count once.
    """
    for part in slices(texts, most_rows=400):
        n = part.last - part.first
        data, owner = table[part.data], part.owners()
        kept = np.ones(len(data), bool)
        kept[1:] = (data[1:] != 32) | (data[:-1] != 32) | (owner[1:] != owner[:-1])
        data, owner = data[kept].astype(np.uint32), owner[kept]
        if len(data) < 3:
            yield part.first, part.last, np.zeros((n, bins), np.float32)
            continue
        grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
        cells = owner[2:] * bins + (grams >> np.uint32(8)) % np.uint32(bins)
        cells = cells[owner[:-2] == owner[2:]]
        yield part.first, part.last, np.bincount(cells, minlength=n * bins).reshape(n, bins).astype(np.float32)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one, with damped counts; a row of zeros stays so."""
    rows = np.sqrt(counts) * idf
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)
