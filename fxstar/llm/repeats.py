"""Finding long passages that occur more than once in a corpus, in any two places.

A text is a row of symbols: words, or bytes. Each run of ``window`` symbols chooses one of
the short seeds inside it by content alone, so equal windows choose equal seeds. Windows
next to each other mostly choose the same one and travel as one piece of text, and only
pieces whose seed occurs elsewhere travel at all. Pieces with equal seeds meet in one
partition, where their windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import map_arrow
from fxstar.llm.text import SPACE, Texts, ragged, segment_ids, slices, span_hashes, window_hashes

#: Bytes of pieces that a task takes in before it compares them.
CHUNK_BYTES = 4 << 20
_HIGH = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class Passages:
    """What counts as a repeat: ``window`` words (or bytes). ``across`` leaves out
    repeats whose first place is in the same document."""
    window: int
    seed: int
    words: bool
    across: bool

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts, and the offsets at which each text's begin."""
        if self.words:
            texts.find_words()
            return texts.word_hashes(), texts.word_offsets
        return texts.codes(), texts.offsets

    def leads(self, texts: Texts, places: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """What seeds are sorted by: a word seed's hash, or the first eight bytes of a byte seed."""
        if self.words:
            return seeds.view(np.int64)
        lead = np.zeros(len(places), np.uint64)
        for i in range(min(8, self.seed)):
            lead = (lead << np.uint64(8)) | texts.data[places + i]
        return (lead ^ np.uint64(1 << 63)).view(np.int64)

    def runs(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of windows that chose the same seed: text, first window, number of windows,
        the seed's place and its hash. Places count from the first text's first symbol."""
        n = len(symbols) - self.window + 1
        if n < 1:
            return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
        seeds = window_hashes(symbols, self.seed)
        # The least hash wins, and of equal ones the first; its place fills the low bits.
        least = (seeds & _HIGH) | np.arange(len(seeds), dtype=np.uint64)
        wide, reach = self.window - self.seed + 1, 1
        while reach < wide:
            step = min(reach, wide - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least[:n] & ~_HIGH).astype(np.int64)
        of = segment_ids(np.diff(offsets))
        inside = of[:n] == of[self.window - 1:]
        new = inside.copy()
        new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new)
        counts = np.diff(np.concatenate([[0], np.cumsum(inside)])[np.append(first, n)])
        return of[first], first, counts, place[first], seeds[place[first]]


def _seeds(docs: DataFrame, rule: Passages) -> DataFrame:
    """The seeds of each document: ``n`` runs chose a seed, ``lead`` is what it is sorted by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            of, _, _, place, seeds = rule.runs(*rule.symbols(texts))
            order = np.lexsort((seeds, of))
            of, place, seeds = of[order], place[order], seeds[order]
            first = np.flatnonzero(np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (of[1:] != of[:-1])])[:len(of)])
            n = np.diff(np.append(first, len(of)))
            of, place, seeds = pa.array(of[first]), place[first], seeds[first]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(of), rows.column(1).take(of), pa.array(seeds.view(np.int64)), pa.array(n),
                 pa.array(rule.leads(texts, place, seeds))], ["key", "text_id", "seed", "n", "lead"])
    return map_arrow(docs.select("key", F.xxhash64("text", F.length("text")).alias("text_id"), "text"), run,
                     "key long, text_id long, seed long, n long, lead long")


def _pieces(marked: DataFrame, rule: Passages, splitters: np.ndarray | None) -> DataFrame:
    """Runs whose seed is among the document's ``seeds``: ``piece`` is the text, ``lead`` what it is
    sorted by and ``part`` where it goes. A piece that a document repeats travels once, with
    the places of its repeats in ``more``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            symbols, offsets = rule.symbols(texts)
            of, first, counts, place, seeds = rule.runs(symbols, offsets)
            hit = np.isin(seeds.view(np.int64), rows.column(3).flatten().to_numpy(zero_copy_only=False))
            of, first, counts, place, seeds = of[hit], first[hit], counts[hit], place[hit], seeds[hit]
            last = first + counts + rule.window - 2
            ids = span_hashes(symbols, first, last + 1)
            order = np.lexsort((first, ids, of))
            start, ids = (first - offsets[of])[order], ids[order]
            new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (np.diff(of[order]) > 0)])[:len(of)]
            once = np.flatnonzero(new)
            repeats = np.concatenate([[0], np.cumsum(~new)])[np.append(once, len(new))]
            more = ragged(start[~new], repeats, pa.int64())
            of, first, last, place, seeds, start = *(x[order[once]] for x in (of, first, last, place, seeds)), start[once]
            lead = rule.leads(texts, place, seeds)
            part = lead if splitters is None else np.searchsorted(splitters, lead, "right")
            if rule.words:
                data, begins, ends = packed(texts)
                first_byte, end_byte = begins[first], ends[last]
            else:
                data, first_byte, end_byte = texts.data.tobytes(), first, last + 1
            cut = [data[i:j] for i, j in zip(first_byte.tolist(), end_byte.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(of)), rows.column(1).take(pa.array(of)), pa.array(start), pa.array(lead), pa.array(part),
                 pa.array(cut, pa.binary()), more], ["key", "doc", "start", "lead", "part", "piece", "more"])

    return map_arrow(marked.select("key", F.coalesce("doc_id", F.lit(-2**63)).alias("doc"), "text", "seeds"), run,
                     "key long, doc long, start long, lead long, part long, piece binary, more array<long>")


def packed(texts: Texts) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words with one space between them, and where each word begins and ends."""
    space = SPACE[texts.data]
    keep = ~space
    after = texts.ends[texts.ends < len(space)]
    keep[after] = True
    begins = (np.cumsum(keep) - 1)[texts.starts]
    return np.where(space, 0x20, texts.data).astype(np.uint8)[keep].tobytes(), begins, begins + texts.ends - texts.starts


def _compare(rule: Passages, same_windows: Callable) -> Callable:
    """Compare the windows of pieces that arrive by lead, and within it from the earliest place
    to the last. Of equal pieces only the first is held, however many follow."""
    def judged(rows: pa.Table, known: int) -> tuple[pa.RecordBatch, np.ndarray]:
        """Spans for the rows from ``known`` on, and the rows that are the first of their kind."""
        texts = Texts(rows["piece"].combine_chunks())
        doc, key, start = (rows[c].to_numpy() for c in ("doc", "key", "start"))
        _, first, kind = np.unique(span_hashes(texts.codes(), texts.offsets[:-1], texts.offsets[1:]), return_index=True, return_inverse=True)
        firsts = np.sort(first)
        texts = Texts(rows["piece"].combine_chunks().take(pa.array(firsts)))
        symbols, offsets = rule.symbols(texts)
        counts = np.maximum(np.diff(offsets) - rule.window + 1, 0)
        of = segment_ids(counts)
        inner = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        group = same_windows(texts, symbols, offsets[of] + inner)
        if rule.across:
            rank = np.unique(doc[firsts], return_inverse=True)[1][of]
        else:
            order = np.lexsort((start[firsts][of] + inner, key[firsts][of], doc[firsts][of]))
            rank = np.empty(len(of), np.int64)
            rank[order] = np.arange(len(of))
        least = np.full(group.max(initial=-1) + 1, len(of), np.int64)
        np.minimum.at(least, group, rank)
        gone = least[group] < rank
        new = np.concatenate([[True], of[1:] != of[:-1]])[:len(of)]
        edge = np.flatnonzero(gone & (new | ~np.concatenate([[False], gone[:-1]])[:len(of)]))
        stop = np.flatnonzero(gone & (np.append(new[1:], True)[:len(of)] | ~np.append(gone[1:], False)[:len(of)]))

        # Later copies of a piece go as a whole, or like the first if that is in the same document.
        own = first[kind]
        at = np.searchsorted(firsts, own)
        whole = (doc > doc[own]) if rule.across else np.arange(len(doc)) != own
        lengths = counts + rule.window - 1
        some = np.searchsorted(of[edge], np.arange(len(firsts) + 1))
        n = np.where(whole, 1, np.diff(some)[at])
        n[:known] = 0
        row = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        pick = np.minimum(some[at[row]] + nth, max(0, len(edge) - 1))
        lows, highs = (inner[edge], inner[stop] + rule.window) if len(edge) else (np.zeros(1, np.int64), np.zeros(1, np.int64))
        low, high = np.where(whole[row], 0, lows[pick]), np.where(whole[row], lengths[at[row]], highs[pick])
        more = rows["more"].combine_chunks()
        bounds, places = np.asarray(more.offsets), np.asarray(more.values)
        repeats = np.diff(bounds)
        repeats[:known] = 0
        # A repeat in the same document fares like its first place, or goes as a whole.
        times = 1 + repeats[row] if rule.across else repeats
        source = np.repeat(np.arange(len(times)), times)
        nth = np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times)
        if rule.across:
            low, high, row = low[source], high[source], row[source]
            begin = np.where(nth == 0, start[row], np.append(places, 0)[np.minimum(bounds[row] + np.maximum(nth - 1, 0), len(places))])
        else:
            begin = np.concatenate([start[row], places[bounds[source] + nth]])
            low, high = np.concatenate([low, np.zeros(len(source), np.int64)]), np.concatenate([high, lengths[at[source]]])
            row = np.concatenate([row, source])
        return pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(begin + low), pa.array(begin + high)], ["key", "from", "to"]), firsts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, known = [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                held.append(batch.slice(at, 2000))
                size += held[-1].column(4).nbytes
                if size > CHUNK_BYTES:
                    rows = pa.Table.from_batches(held)
                    out, firsts = judged(rows, known)
                    yield out
                    lead = rows["lead"].to_numpy()
                    rows = rows.take(pa.array(firsts[lead[firsts] == lead[-1]])).combine_chunks()
                    held, size, known = rows.to_batches(), 0, len(rows)
        if held:
            yield judged(pa.Table.from_batches(held), known)[0]
    return run


def repeated_spans(docs: DataFrame, rule: Passages, same_windows: Callable, by_range: bool) -> DataFrame:
    """``docs`` (``key``, ``doc_id``, ``text``) with ``spans``: start and end, in symbols, of each
    stretch that also begins at an earlier place. Spans may overlap; null means none.

    Pieces with equal leads meet in one partition: by hash, or ``by_range``, between splitters
    taken from the leads of some documents. ``same_windows`` numbers windows so that equal
    ones get the same number. A text that is a full copy of an earlier one goes as a whole,
    and takes no part in the search.
    """
    place = F.struct(F.coalesce("doc_id", F.lit(-2**63)).alias("doc"), "key")
    ids = docs.select(F.xxhash64("text", F.length("text")).alias("text_id"), place.alias("place"))
    firsts = ids.groupBy("text_id").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    copies = ids.join(firsts, "text_id").where("place > first").select(F.col("place.key").alias("key")).distinct()

    seeds = _seeds(docs, rule)
    again = (F.min("text_id") < F.max("text_id")) if rule.across else (F.min("text_id") < F.max("text_id")) | (F.max("n") > 1)
    shared = seeds.groupBy("seed").agg(again.alias("again")).where("again").select("seed")
    marks = (seeds.join(shared, "seed").groupBy("key").agg(F.collect_set("seed").alias("seeds"))
             .join(copies, "key", "left_anti"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = None
    if by_range:
        some = _seeds(docs.sample(0.02, seed=5), rule).agg(F.percentile_approx("lead", [i / parts for i in range(1, parts)] or [0.5], 1000))
        splitters = np.unique(np.array(some.first()[0] or [], np.int64))
    pieces = _pieces(docs.join(marks, "key"), rule, splitters)
    # Hashed, the numbers of ranges would put several into one partition and none into others.
    dealt = pieces.repartitionById(parts, F.col("part").cast("int")) if by_range else pieces.repartition(parts, "part")
    found = map_arrow(dealt.drop("part").sortWithinPartitions("lead", "doc", "key", "start")
                      .select("key", "doc", "start", "lead", "piece", "more"), _compare(rule, same_windows), "key long, from long, to long")
    everything = copies.select("key", F.lit(0).cast("long").alias("from"), F.lit(2**62).alias("to"))
    spans = found.unionByName(everything).groupBy("key").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    return docs.join(spans, "key", "left")


def covered(spans: pa.Array, offsets: np.ndarray, window: int) -> np.ndarray:
    """Which symbols lie in a span. ``spans`` has one list per text. Spans end with their text,
    and a text shorter than ``window`` has none."""
    counts = np.diff(np.asarray(spans.offsets)) if len(spans) else np.zeros(0, np.int64)
    flat = spans.flatten()
    base = np.repeat(offsets[:-1], counts)
    sizes = np.repeat(np.diff(offsets), counts)
    sizes[sizes < window] = 0
    steps = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(steps, base + np.minimum(flat.field(0).to_numpy(zero_copy_only=False), sizes), 1)
    np.add.at(steps, base + np.minimum(flat.field(1).to_numpy(zero_copy_only=False), sizes), -1)
    return np.cumsum(steps[:-1]) > 0
