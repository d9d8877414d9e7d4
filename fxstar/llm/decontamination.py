"""Finding benchmark items in documents, small changes included.

An item may differ from a document's passage by a number of edits in proportion to its
length. Cut into one piece more than that number, it has at least one piece that the
edits leave whole. One pass of an Aho-Corasick automaton finds every such piece in a
document; the text around each hit is then compared with the whole item by Myers'
bit-parallel edit distance. Short items, which edits would turn into other texts, must
occur as they are, and not as part of a longer word.

Benchmarks are small beside a corpus, and are broadcast in blocks of bounded size; every
document is held against every block. Case and white space are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import map_arrow
from fxstar.llm.text import slices

#: Characters of benchmark text that one broadcast holds at most (or one item).
BLOCK_CHARS = 4_000_000


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def splits_word(text: str, at: int) -> bool:
    """Whether a letter or digit stands on both sides of the place ``at``."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def best_distance(pattern: str, text: str) -> int:
    """The fewest edits between ``pattern`` and any substring of ``text`` (Myers 1999)."""
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    up, down, score, best = full, 0, m, m
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        equal |= down
        up, down = fall | (full & ~(equal | rise)), rise & equal
    return best


class Matcher:
    """Finds items in a text. Items under ``min_chars`` characters are found only without
    edits and between word boundaries."""

    def __init__(self, items: list[tuple[int, str]], edits: float, min_chars: int):
        pieces = defaultdict(list)
        self.items = [(key, text) for key, raw in items if (text := normalise(raw))]
        self.min_chars = min_chars
        self.budgets = [int(len(text) * edits) if len(text) >= min_chars else 0 for _, text in self.items]
        for i, (_, text) in enumerate(self.items):
            n = self.budgets[i] + 1
            cuts = [len(text) * k // n for k in range(n + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((i, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Item id -> fewest edits, for each item within its budget in ``text``."""
        found: dict[int, int] = {}
        if not self.items:
            return found
        text = normalise(text)
        tried = set()
        for last, places in self.automaton.iter(text):
            for i, end in places:
                start = last + 1 - end
                if (i, start) in tried:
                    continue
                tried.add((i, start))
                (key, item), budget = self.items[i], self.budgets[i]
                if found.get(key) == 0:
                    continue
                if len(item) < self.min_chars:
                    if not (splits_word(text, start) or splits_word(text, start + len(item))):
                        found[key] = 0
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[key] = 0
                    continue
                distance = best_distance(item, text[max(0, start - budget):start + len(item) + budget])
                if distance <= budget:
                    found[key] = min(distance, found.get(key, distance))
        return found


def find_items(docs: DataFrame, items: DataFrame, keep: list[str], edits: float = 0.05, min_chars: int = 30) -> DataFrame:
    """The columns ``keep`` of every document with ``items``: the ids of the benchmark items
    found in its text, in order, each with its number of edits.

    ``items`` has the columns ``item_id`` and ``text``. Null texts match nothing; repeated
    items count once per id.
    """
    context = docs.sparkSession.sparkContext
    blocks, block, chars = [], [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").toLocalIterator():
        if block and chars + len(row.text) > BLOCK_CHARS:
            blocks.append(context.broadcast(block))
            block, chars = [], 0
        block.append((row.item_id, row.text))
        chars += len(row.text)
    blocks.append(context.broadcast(block))
    fields = docs.select(*keep).schema.simpleString()[len("struct<"):-1]
    found_type = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))

    def scan(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block.value, edits, min_chars)
            for rows, _ in slices(batches, "_text"):
                found = [[{"item_id": k, "edits": v} for k, v in sorted(matcher.find(text or "").items())]
                         for text in rows.column(len(keep) + 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(found, found_type)], [*keep, "_row", "items"])
        return map_arrow(docs.select(*keep, F.monotonically_increasing_id().alias("_row"), F.col("text").alias("_text")),
                         run, f"{fields}, _row long, items array<struct<item_id:long,edits:long>>")

    scans = [scan(block) for block in blocks]
    if len(scans) == 1:
        return scans[0].drop("_row")
    return (reduce(DataFrame.unionByName, scans).groupBy("_row", *keep)
            .agg(F.array_sort(F.flatten(F.collect_list("items"))).alias("items")).drop("_row"))
