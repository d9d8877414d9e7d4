"""Removing passages that a document shares with an earlier one, by aligning lines.

Documents meet through the passages they share: runs of adjacent lines, each just long enough
to be removed. Every run points to the earliest document that holds it, so the number of
pairs grows with the number of lines, never with the square of a line's frequency. Each pair is aligned by patience diff on line hashes alone: lines found once in
both documents anchor the alignment where their order agrees, and matches grow from the
anchors. Aligned blocks long enough to be more than chance go from the later document. An
alignment matches each line once and in order, so passages that either document repeats, or
that stand in another order, are then looked up by their runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import map_arrow, pin
from fxstar.llm.text import NEWLINE, ragged, segment_ids, slices, span_hashes, window_hashes

#: Fewest words in an aligned block that is removed.
MIN_BLOCK_WORDS = 10


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks of two sequences as (start in a, start in b, length)."""
    blocks, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        start = a0
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            a0, b0 = a0 + 1, b0 + 1
        if a0 > start:
            blocks.append((start, b0 - (a0 - start), a0 - start))
        end = a1
        while a1 > a0 and b1 > b0 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
        if end > a1:
            blocks.append((a1, b1, end - a1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: j for j, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        pairs = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place]
        # The longest run of anchors in rising order on both sides, by patience sorting.
        tops, piles, back = [], [], []
        for k, (_, j) in enumerate(pairs):
            at = bisect_left(tops, j)
            back.append(piles[at - 1] if at else None)
            tops[at:at + 1], piles[at:at + 1] = [j], [k]
        k, anchors = (piles[-1] if piles else None), []
        while k is not None:
            anchors.append(pairs[k])
            k = back[k]
        edges = [(a0 - 1, b0 - 1), *anchors[::-1], (a1, b1)]
        blocks += [(i, j, 1) for i, j in anchors]
        if anchors:
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    blocks.sort()
    joined: list[tuple[int, int, int]] = []
    for i, j, n in blocks:
        if joined and joined[-1][0] + joined[-1][2] == i and joined[-1][1] + joined[-1][2] == j:
            joined[-1] = (*joined[-1][:2], joined[-1][2] + n)
        else:
            joined.append((i, j, n))
    return joined


def shortest_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest run of at least ``MIN_BLOCK_WORDS`` words from each line on,
    and of that up to each line, within its text. They cover every longer block from inside."""
    sums = np.concatenate([[0], np.cumsum(words)])
    of, line = segment_ids(np.diff(offsets)), np.arange(len(words))
    ends = np.searchsorted(sums, sums[:-1] + MIN_BLOCK_WORDS)
    starts = np.searchsorted(sums, sums[1:] - MIN_BLOCK_WORDS, "right") - 1
    on = ends <= offsets[of + 1]
    back = (starts >= offsets[of]) & (ends[starts] != line + 1)
    return np.concatenate([line[on], starts[back]]), np.concatenate([ends[on], line[back] + 1])


def shared_lines(a: list[int], words: list[int], b: list[int]) -> list[int]:
    """The places in ``a`` of all lines in blocks of at least ``MIN_BLOCK_WORDS`` words that
    ``b`` holds too. ``words`` has the number of words of each line of ``a``."""
    gone = np.zeros(len(a), bool)
    for i, _, n in patience_blocks(a, b):
        gone[i:i + n] = sum(words[i:i + n]) >= MIN_BLOCK_WORDS
    ours, theirs = np.array(a, np.int64), np.array(b, np.int64)
    if (np.isin(ours, theirs) & ~gone).any():
        starts, ends = shortest_runs(np.array(words, np.int64), np.array([0, len(a)]))
        ours, theirs, sizes = ours.view(np.uint64), theirs.view(np.uint64), ends - starts
        for size in np.unique(sizes).tolist():
            first = starts[sizes == size]
            for i in first[np.isin(span_hashes(ours, first, first + size), window_hashes(theirs, size))].tolist():
                gone[i:i + size] = True
    return np.flatnonzero(gone).tolist()


def _outline(docs: DataFrame) -> DataFrame:
    """For each document the hash and the number of words of every line that has words,
    with the line's number, and the hashes of its ``runs``. The texts themselves stay behind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            texts.find_words()
            cuts = np.unique(np.concatenate([texts.offsets, np.flatnonzero(texts.data == NEWLINE) + 1]))
            starts, ends = cuts[:-1], cuts[1:]
            first, last = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
            of = np.searchsorted(texts.offsets, starts, "right") - 1
            number = np.arange(len(starts)) - np.searchsorted(starts, texts.offsets[:-1])[of]
            full = last > first
            hashes = span_hashes(texts.codes(), texts.starts[first[full]], texts.ends[last[full] - 1])
            offsets = np.searchsorted(of[full], np.arange(len(texts) + 1))
            first_line, end_line = shortest_runs((last - first)[full], offsets)
            order = np.argsort(first_line, kind="stable")
            first_line, end_line = first_line[order], end_line[order]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], ragged(hashes.view(np.int64), offsets, pa.int64()), ragged(number[full], offsets, pa.int32()),
                 ragged((last - first)[full], offsets, pa.int32()),
                 ragged(span_hashes(hashes, first_line, end_line).view(np.int64), np.searchsorted(first_line, offsets), pa.int64())],
                ["key", "doc_id", "lines", "numbers", "words", "runs"])
    return map_arrow(docs.select("key", "doc_id", "text"), run,
                     "key long, doc_id long, lines array<long>, numbers array<int>, words array<int>, runs array<long>")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``key`` and ``removed``, the numbers of the lines to remove, for documents with any.

    ``docs`` has ``key``, ``doc_id`` and ``text``. Documents are ordered by id, null last, and
    those that share an id by key; of rows that repeat both, one stands for all.
    """
    outlines = pin(_outline(docs).dropDuplicates(["key"]))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    runs = outlines.select("key", place.alias("place"), F.explode(F.array_distinct("runs")).alias("run"))
    owners = runs.groupBy("run").agg(F.min("place").alias("owner"), F.count("*").alias("n")).where("n > 1")
    pairs = runs.join(owners, "run").where(F.col("place") > F.col("owner")).select("key", F.col("owner.key").alias("other")).distinct()
    sides = outlines.select("key", "lines")
    aligned = (pairs.join(outlines.select("key", "lines", "numbers", "words"), "key")
               .join(sides.select(F.col("key").alias("other"), F.col("lines").alias("other_lines")), "other")
               .select("key", "lines", "numbers", "words", "other_lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, removed = [], []
            for row in batch.to_pylist():
                gone = [row["numbers"][k] for k in shared_lines(row["lines"], row["words"], row["other_lines"])]
                if gone:
                    keys.append(row["key"])
                    removed.append(gone)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(removed, pa.list_(pa.int32()))], ["key", "removed"])

    return (map_arrow(aligned, run, "key long, removed array<int>").groupBy("key")
            .agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_removed``, the number of
    lines that went. Other lines stay as they are, as do other columns; one that is already
    called ``n_removed`` is replaced."""
    key = F.xxhash64("doc_id", "text")
    removed = repeated_lines(docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text"))
    columns = [c for c in docs.columns if c != "n_removed"]
    docs = docs.select(F.struct(*columns).alias("_doc"), key.alias("key")).join(removed, "key", "left")
    lines = F.split(F.col("_doc.text"), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = (F.when(F.col("removed").isNull(), F.col("_doc.text"))
            .otherwise(F.array_join(F.transform(left, lambda i: F.element_at(lines, i + 1)), "\n")))
    return docs.select(*(text.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in columns),
                       F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
