"""Word positions and word hashes of whole Arrow text columns, in numpy.

The operators that compare texts word by word run inside ``mapInArrow`` tasks.
They all need the same thing: where the words of each text are, and a 64-bit
hash of each, without a Python object per word.  Both are computed here over
the UTF-8 bytes of a slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)

SPACES = b" \t\n\v\f\r"
"""Separators of plain words: everything else belongs to a word."""

NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
"""Separators of alphanumeric words: ASCII digits, letters and all non-ASCII characters belong to a word."""


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), n)
        return self.up, self.down


_POWERS = _Powers()


def span_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:stop]``, from one running sum over all values."""
    n = len(values)
    up, down = _POWERS.get(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(1)) * up[:n], out=total[1:])
    return mix((total[stop] - total[start]) * down[start])


@dataclass
class Words:
    """Words of several texts, one after the other.

    ``first[d] : first[d + 1]`` are the words of text ``d``; ``start`` and
    ``stop`` are their byte positions in ``data``, the texts' joined UTF-8.
    """

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def ends(self) -> np.ndarray:
        """For each word, the index just past the last word of its text."""
        return np.repeat(self.first[1:], self.counts())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined UTF-8 bytes of a string column and the offset of each text in them; null counts as empty."""
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return joined, at - at[0]


def find_words(column: pa.Array, separators: bytes = SPACES, fold_case: bool = False) -> Words:
    """Words of each text: longest runs of bytes that are no separator.

    ``separators`` are ASCII, so a multi-byte character is never cut.
    ``fold_case`` makes the hashes (not the positions) ignore the case of A-Z.
    """
    data, at = utf8(column)
    n = len(data)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    byte = np.arange(256, dtype=np.uint64)
    if fold_case:
        byte[65:91] += np.uint64(32)
    word = np.zeros(n + 2, bool)
    word[1:-1] = inside[data]
    cuts = at[(at > 0) & (at < n)]
    begins = word[1:-1] & ~word[:-2]
    begins[cuts] = word[1:-1][cuts]
    finishes = word[1:-1] & ~word[2:]
    finishes[cuts - 1] = word[1:-1][cuts - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, at, start, stop, span_hashes(byte[data], start, stop), np.searchsorted(start, at))


def sequence_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each position; positions too near the end are left out."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, seed + 1, np.uint64)
    for k in range(length):
        out = out * _BASE + words[k : k + n]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``most`` text bytes (a longer text is a slice of its own).

    This bounds the memory of whatever is computed for each byte or word.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            upto = max(row + 1, int(np.searchsorted(size, (size[row - 1] if row else 0) + most, "right")))
            yield batch.slice(row, upto - row)
            row = upto
