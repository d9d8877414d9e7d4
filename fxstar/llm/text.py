"""Vectorised word and hash helpers that run inside Spark tasks.

A column of texts is seen as one long UTF-8 byte array with the offsets at which
each text begins. Words are runs of bytes other than ASCII space and the bytes
0x09 to 0x0D, so every multi-byte character belongs to a word. Hashes are 64 bits
wide and depend on content alone, so they agree between tasks and reruns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of at most this many bytes (or one text, if longer),
#: which bounds a task's memory whatever the size of an Arrow batch.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEWLINE = 0x0A

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``symbols[start:end]``, equal for equal content."""
    up, down = powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive symbols."""
    n = max(0, len(symbols) - size + 1)
    if not n:
        return np.zeros(0, np.uint64)
    up, down = powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)


class Texts:
    """Texts as bytes, with the words found in them. A null text is empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        buffers = column.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """Lower-case the letters A to Z; other characters stay as they are."""
        self.data = _LOWER[self.data]
        return self

    def codes(self) -> np.ndarray:
        """One 64-bit code per byte, to be hashed."""
        return _BYTE_CODES[self.data]

    def find_words(self) -> Texts:
        """Set word bounds, and ``word_offsets``: the first word of each text."""
        space = SPACE[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.offsets] = True
        before = np.ones(len(self.data), bool)
        before[1:] = space[:-1]
        after = np.ones(len(self.data), bool)
        after[:-1] = space[1:]
        self.starts = np.flatnonzero(~space & (before | first[:-1]))
        self.ends = np.flatnonzero(~space & (after | first[1:])) + 1
        self.word_offsets = np.searchsorted(self.starts, self.offsets)
        return self

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.codes(), self.starts, self.ends)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with bounded text, each with its ``Texts``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
            part = batch.slice(at, stop - at)
            yield part, Texts(part.column(part.schema.get_field_index(text)))
            at = stop


def ragged(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose row i holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))
