"""Hashed word shingles of many documents at once.

Words are runs of characters other than ASCII white space, with ``A``-``Z`` in
lower case.  A shingle is a run of ``width`` words; a document with fewer words
has one shingle, the whole sequence.
"""

from __future__ import annotations

import numpy as np

from routegraph.llm.texts import Slice

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A random 64-bit value for each byte, equal for both cases of a letter.
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, _BASE))])


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the position of its document in the slice."""
    if not len(part.data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACE[part.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = part.starts[:-1][part.lengths > 0]
    begins[bounds] = inside[bounds]
    begins = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[bounds[1:] - 1] = inside[bounds[1:] - 1]
    ends = np.flatnonzero(ends) + 1
    # The letters of a word, each times a power of the base that counts from the word's begin.
    at = np.arange(len(part.data)) - np.repeat(begins, np.diff(np.append(begins, len(part.data)))) if len(begins) and begins[0] == 0 else None
    if at is None:
        owner = np.cumsum(np.bincount(begins, minlength=len(part.data))) - 1
        at = np.arange(len(part.data)) - np.where(owner >= 0, begins[owner] if len(begins) else 0, 0)
    values = np.where(inside, _BYTE[part.data], np.uint64(0))
    values *= _powers(int(at.max()) + 1)[at]
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = mix(np.add.reduceat(values, begins))
    return words, np.searchsorted(part.starts, begins, "right") - 1


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each document, and where each document's begin."""
    words, owner = word_hashes(part)
    n = part.last - part.first
    counts = np.bincount(owner, minlength=n)
    hashes, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(words) >= width:
        total = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            total = mix(total + words[i : len(words) - width + 1 + i])
        whole = owner[: len(total)] == owner[width - 1 :]
        hashes, owners = total[whole], owner[: len(total)][whole]
    short = (counts > 0) & (counts < width)
    if short.any():
        begins = np.cumsum(counts) - counts
        extra = []
        for d in np.flatnonzero(short):
            total = np.full(1, counts[d], np.uint64)
            for word in words[begins[d] : begins[d] + counts[d]]:
                total = mix(total * _BASE + word)
            extra.append(total[0])
        hashes = np.concatenate([hashes, np.array(extra, np.uint64)])
        owners = np.concatenate([owners, np.flatnonzero(short)])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(n + 1))
