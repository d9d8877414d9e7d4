"""Quality rules whose limits follow each language and source.

Every document gets counts of words, symbols, repeated lines and repeated phrases.
Ratios of those counts go into one quantile sketch per language and source; the
sketches set the limits that the documents are then filtered by. A sketch counts
values in logarithmic bins (1 % wide), so sketches merge by adding counts, in any
order and with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstar.llm.frames import map_arrow, pin
from fxstar.llm.text import NEWLINE, SPACE, Texts, mix, segment_ids, slices, span_hashes, window_hashes

#: Limits that hold for every document: fewest words, and the largest share of
#: words (in percent) that may stand in phrases found twice or more.
MIN_WORDS, MAX_REPEAT_PERCENT, PHRASE = 20, 30, 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

#: Ratio -> the least distance from the middle half of a group at which a value can
#: count as an outlier, so that groups of near-identical texts keep normal ones.
SLACK = {"word_length": 2.5, "symbols_per_word": 0.25, "repeated_lines": 0.2, "repeated_words": 0.15,
         "echoed_words": 0.1}
_BINS_PER_E = 1 / np.log(1.01)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words"]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


def count_text(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    texts.find_words()
    n, data, words = len(texts), texts.data, texts.n_words
    per_text = lambda hits, offsets: np.diff(np.concatenate([[0], np.cumsum(hits)])[offsets])
    characters = ~SPACE[data] & ((data & 0xC0) != 0x80)

    cuts = np.unique(np.concatenate([texts.offsets, np.flatnonzero(data == NEWLINE) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    ends = ends - (data[ends - 1] == NEWLINE)
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[worded], ends[worded]
    of = np.searchsorted(texts.offsets, starts, "right") - 1
    _, later = _repeats(mix(span_hashes(texts.codes(), starts, ends) + mix(of.astype(np.uint64))))

    of_word = segment_ids(words)
    hashes = texts.word_hashes()
    echoes = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1]))
    phrases = window_hashes(hashes, PHRASE)
    inside = of_word[:len(phrases)] == of_word[PHRASE - 1:] if len(phrases) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    often, _ = _repeats(mix(phrases[at] + mix(of_word[at].astype(np.uint64))))
    steps = np.zeros(len(of_word) + 1, np.int64)
    np.add.at(steps, at[often], 1)
    np.add.at(steps, at[often] + PHRASE, -1)
    return {"n_words": words, "word_chars": per_text(characters, texts.offsets),
            "n_symbols": per_text(_SYMBOL[data], texts.offsets), "n_lines": np.bincount(of, minlength=n),
            "n_dup_lines": np.bincount(of[later], minlength=n),
            "n_repeat_words": per_text(np.cumsum(steps[:-1]) > 0, texts.word_offsets),
            "n_echo_words": np.bincount(of_word[echoes], minlength=n)}


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with its counts. A null text counts as empty."""
    fields = docs.select(*keep).schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "_text"):
            counts = count_text(texts)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [*keep, *COUNTS])

    return map_arrow(docs.select(*keep, F.col("text").alias("_text")), run,
                     fields + "".join(f", {c} long" for c in COUNTS))


def _ratios() -> dict[str, Column]:
    """The judged ratios. Constants in the divisors keep one repeated line or phrase of
    a short text from counting as much as many in a long one."""
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 8),
            "repeated_words": F.col("n_repeat_words") / (F.col("n_words") + 50),
            "echoed_words": F.col("n_echo_words") / words}


def limits(measured: DataFrame, groups: list[str], fences: float = 3.0) -> DataFrame:
    """Lowest and highest accepted value of each ratio, one row per group: the middle
    half of the group's values, widened on both sides by ``fences`` times its width."""
    ratio = F.explode(F.map_from_arrays(F.array(*map(F.lit, _ratios())), F.array(*_ratios().values())))
    sketch = (measured.where(~F.col("base_failed")).select(*groups, ratio.alias("ratio", "value"))
              .groupBy(*groups, "ratio", F.when(F.col("value") > 0, F.ceil(F.ln("value") * _BINS_PER_E)).alias("bin"))
              .agg(F.count("*").alias("n")))
    group = Window.partitionBy(*groups, "ratio")
    below = F.sum("n").over(group.orderBy(F.col("bin").asc_nulls_first()))
    value = F.coalesce(F.exp((F.col("bin") - 0.5) / _BINS_PER_E), F.lit(0.0))
    quarter = lambda q: F.min(F.when(F.col("below") >= q * F.col("all"), F.col("value")))
    slack = F.create_map(*[F.lit(x) for pair in SLACK.items() for x in pair])[F.col("ratio")]
    margin = F.greatest(fences * (F.col("q3") - F.col("q1")), slack)
    return (sketch.select(*groups, "ratio", below.alias("below"), F.sum("n").over(group).alias("all"), value.alias("value"))
            .groupBy(*groups, "ratio").agg(quarter(0.25).alias("q1"), quarter(0.75).alias("q3"))
            .groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct(
                "ratio", F.struct((F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high"))))).alias("limits")))


def judge(docs: DataFrame, keep: list[str], groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``keep`` and the counts of each row of ``docs`` (columns ``text``, and ``groups``),
    with ``base_failed`` and the verdict ``kept``.

    Null languages and sources form groups of their own. Repeated rows count as often
    as they occur. A document without words fails the base rules.
    """
    names = [f"_group{i}" for i in range(len(groups))]
    docs = docs.select(*keep, "text", *(F.col(g).alias(n) for g, n in zip(groups, names)))
    measured = pin(measure(docs, [*keep, *names]).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    found = limits(measured, names).select(*(F.col(n).alias(f"{n}_of") for n in names), "limits")
    same = [F.col(n).eqNullSafe(F.col(f"{n}_of")) for n in names]
    within = F.lit(True)
    for name, value in _ratios().items():
        within &= F.coalesce(value.between(F.col("limits")[name]["low"], F.col("limits")[name]["high"]), F.lit(False))
    return (measured.join(found, same, "left").withColumn("kept", ~F.col("base_failed") & within)
            .select(*keep, *COUNTS, "base_failed", "kept"))
