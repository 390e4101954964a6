"""Texts of a DataFrame as byte arrays, in slices of bounded size.

The operators that look at every byte of a text work on whole slices with
NumPy: the UTF-8 bytes of many documents lie one after the other in one array,
and ``starts`` tells where each document begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text in one slice.  A longer document makes a slice of its own.
SLICE_BYTES = 2_000_000
#: Documents in one slice.
SLICE_ROWS = 1_000


@dataclass
class Slice:
    """Documents ``first`` to ``last`` (exclusive) of an Arrow batch."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """For each byte, the position of its document in the slice."""
        return np.repeat(np.arange(self.last - self.first), self.lengths)


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS) -> Iterator[Slice]:
    """Cut a column of texts into slices; a null text counts as empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    wide = texts.type == pa.large_string()
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(texts))
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def windows(data: bytes, end: bytes, most_bytes: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut bytes into parts of bounded size, each but the last up to an ``end`` byte.

    A stretch without one that is longer than ``most_bytes`` stays whole.
    """
    first = 0
    while len(data) - first > most_bytes:
        last = data.rfind(end, first, first + most_bytes) + 1 or data.find(end, first + most_bytes) + 1 or len(data)
        yield data[first:last]
        first = last
    yield data[first:]
