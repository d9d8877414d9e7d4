"""Removing passages of many words that an earlier document also holds.

Windows are spread by minimiser: consecutive windows that share one form a super-k-mer,
which travels as one packed string to the partition of its minimiser. There the windows
are sorted, so that equal ones lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import keyed, map_arrow
from fxstar.llm.repeats import Passages, covered, packed, repeated_spans
from fxstar.llm.text import Texts, slices, window_hashes

MINIMISER_WORDS = 8


def remove_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, its
    remaining words with one space between them.

    A word goes if it lies in ``window`` consecutive words that also occur in a document with a
    smaller id, whatever was removed there. Null ids come before all others. A null text has no words.
    """
    rule = Passages(window, min(MINIMISER_WORDS, window), words=True, across=True)

    def same_windows(texts: Texts, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.unique(window_hashes(symbols, window)[places], return_inverse=True)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            texts.find_words()
            gone = covered(rows.column(2), texts.word_offsets, window)
            data, begins, ends = packed(texts)
            n_removed, kept = [], []
            for i in range(len(texts)):
                a, b = texts.word_offsets[i:i + 2]
                left = np.flatnonzero(~gone[a:b]) + a
                n_removed.append(b - a - len(left))
                breaks = np.flatnonzero(np.diff(left) > 1)
                firsts, lasts = left[np.append(0, breaks + 1)] if len(left) else [], left[np.append(breaks, len(left) - 1)] if len(left) else []
                kept.append(b" ".join(data[begins[x]:ends[y]] for x, y in zip(firsts, lasts)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts.n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    found = repeated_spans(keyed(docs), rule, same_windows, by_range=False)
    spans = F.coalesce("spans", F.array().cast("array<struct<from:long,to:long>>"))
    return map_arrow(found.select("doc_id", "text", spans.alias("spans")), run,
                     "doc_id long, n_words long, n_removed long, kept_text string")
