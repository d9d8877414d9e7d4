"""Removing passages of many bytes that also begin earlier, by sorting suffixes.

Suffixes that start at a seed are spread by range: splitters sampled from their leading
bytes cut the sorted order into partitions of about equal size. Suffixes with equal leads
always fall on the same side of a splitter, so no repeat spans two partitions. Each
partition sorts its suffixes by multikey quicksort, eight bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import keyed, map_arrow
from fxstar.llm.repeats import Passages, covered, repeated_spans
from fxstar.llm.text import Texts, slices, window_hashes

SEED_BYTES = 16


def sort_suffixes(data: np.ndarray, places: np.ndarray, length: int, hashes: np.ndarray) -> np.ndarray:
    """Number the suffixes at ``places`` so that those equal in their first ``length`` bytes share
    a number. Groups are split by the next eight bytes until all in a group are equal,
    which ``hashes`` of the whole length tell, or stand alone."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    tokens = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)]
    numbers = np.arange(len(places))
    left, groups = np.arange(len(places)), np.zeros(len(places), np.int64)
    for depth in range(0, length, 8):
        if not len(left):
            break
        token = np.ascontiguousarray(tokens[places[left] + min(depth, max(0, length - 8))]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((token, groups))
        left, groups, token = left[order], groups[order], token[order]
        new = np.ones(len(left), bool)
        new[1:] = (groups[1:] != groups[:-1]) | (token[1:] != token[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(left)))
        groups = np.repeat(np.arange(len(starts)), sizes)
        numbers[left] = left[starts][groups]
        whole = hashes[left]
        mixed = np.bincount(groups, weights=whole != whole[starts][groups], minlength=len(starts)) > 0
        left, groups = left[mixed[groups]], groups[mixed[groups]]
    return numbers


def remove_passages(docs: DataFrame, window: int = 100) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    bytes that remain.

    A byte goes if it lies in ``window`` consecutive bytes of its text that also begin in a document
    with a smaller id, or earlier in the same one, whatever was removed there. Null ids come before
    all others; rows that share an id are ordered by their texts' hash. A null text is empty.
    """
    rule = Passages(window, min(SEED_BYTES, window), words=False, across=False)

    def same_windows(texts: Texts, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return sort_suffixes(texts.data, places, window, window_hashes(symbols, window)[places])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            gone = covered(rows.column(2), texts.offsets, window)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            begins[heads] = gone[heads]
            count = lambda hits: np.diff(np.concatenate([[0], np.cumsum(hits)])[texts.offsets])
            kept = texts.data[~gone].tobytes()
            ends = np.concatenate([[0], np.cumsum(count(~gone))]).tolist()
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(x, pa.int64()) for x in (np.diff(texts.offsets), count(gone), count(begins))),
                 pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_spans(keyed(docs), rule, same_windows, by_range=True)
    spans = F.coalesce("spans", F.array().cast("array<struct<from:long,to:long>>"))
    return map_arrow(found.select("doc_id", "text", spans.alias("spans")), run,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
