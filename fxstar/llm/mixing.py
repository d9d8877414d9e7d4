"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents. A document's finish time is the number
of words its source has given once it is through, divided by the source's target, so
sources advance side by side in proportion to their targets. Taking documents in order
of finish time until the budget is spent gives the mix. A source with a target above its
size starts again from its first document, at most ``MAX_PASSES`` times in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstar.llm.frames import map_arrow, pin
from fxstar.llm.text import slices

MAX_PASSES = 3
#: Documents per bin of a running total; bins multiply with the input, not in size.
BIN_ROWS = 20_000


def count_words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``size``, the number of words in ``text`` (null: 0)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts.find_words().n_words, pa.int64())], [*keep, "size"])

    fields = docs.select(*keep).schema.simpleString()[len("struct<"):-1]
    return map_arrow(docs.select(*keep, F.col("text").alias("_text")), run, f"{fields}, size long")


def running_total(df: DataFrame, amount: str, groups: list[str], bin: Column, order: list[Column | str]) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over earlier rows of the group. ``bin`` rises
    with ``order``; totals of whole bins are summed first, so no task sorts a whole group."""
    df = df.withColumn("_bin", bin)
    if not groups:
        df, groups = df.withColumn("_all", F.lit(0)), ["_all"]
    earlier = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (df.groupBy(*groups, "_bin").agg(F.sum(amount).alias("_sum"))
            .select(*(F.col(g).alias(f"{g}_of") for g in groups), F.col("_bin").alias("_bin_of"),
                    F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier")))
    same = [F.col(g).eqNullSafe(F.col(f"{g}_of")) for g in [*groups, "_bin"]]
    inside = Window.partitionBy(*groups, "_bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(bins, same)
            .withColumn("before", F.col("_earlier") + F.col("_inside"))
            .drop("_bin", "_all", "_bin_of", "_earlier", "_inside", *(f"{g}_of" for g in groups)))


def targets(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words to take from each source.

    The weights apply in turn to the sources in code-point order, null last, and share out
    the size of all sources. A source takes at most ``MAX_PASSES`` times its size; what is
    left over is shared among the others by weight. There is one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = MAX_PASSES * F.col("source_size")
    # Sources reach their cap in order of cap over weight. ``level`` is the share per unit of
    # weight if the sources before a row are capped; the first row that it fits ends the search.
    rising = every.orderBy(F.col("most") / F.col("weight"), F.col("source_of").asc_nulls_last())
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    first_fit = F.first(fits, ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.coalesce(first_fit, F.lit(float("inf")))
    return (sources.select(F.col("source").alias("source_of"), "source_size", "_rows", weight.alias("weight"), most.alias("most"))
            .withColumn("level", level).withColumn("target", F.least(F.col("most").cast("double"), share * F.col("weight")))
            .select("source_of", "source_size", "_rows", "target"))


def mix(docs: DataFrame, keep: list[str], weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """``keep`` of each document with ``size``, ``source_size``, ``target`` and ``taken``, the
    words that the mix takes of it, repeats counted, and ``finish``, when it is first through.

    A source's last document may be taken in part, so that sources meet their targets.
    The order is a hash of ``keep``: reruns agree, and rows that repeat are alike.
    Documents without words are never taken.
    """
    sized = pin(count_words(docs.select("*", F.col("source").alias("_source")), [*keep, "_source"])
                .withColumn("_at", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keep), 1))
                .withColumn("_row", F.monotonically_increasing_id()))
    sources = sized.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    known = targets(sources, weights)
    queued = sized.join(known, F.col("_source").eqNullSafe(F.col("source_of")))
    width = F.floor(F.lit(float(2**63)) / F.ceil(F.col("_rows") / BIN_ROWS))
    queued = running_total(queued, "size", ["_source"], F.floor(F.col("_at") / width), ["_at", *keep, "_row"])

    copies = queued.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
    given = F.col("_pass") * F.col("source_size") + F.col("before")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - given))
    copies = (copies.withColumn("_part", part).where("_part > 0 or _pass = 0")
              .withColumn("_finish", F.when(F.col("_part") > 0, (given + F.col("_part")) / F.col("target"))).drop("before"))
    budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("words"), F.count("*").alias("rows")).first()
    # Equal steps of finish time hold about equal numbers of words, and so make even bins.
    # Rows that give no words are spread over the bins by their place in the shuffle.
    bins = 1 + budget.rows // BIN_ROWS
    step = F.coalesce(F.floor(F.col("_finish") * bins), F.col("_at") % bins)
    served = running_total(copies, "_part", [], step, ["_finish", "_at", *keep, "_row", "_pass"])
    taken = F.greatest(F.lit(0), F.least("_part", F.lit(budget.words) - F.col("before")))
    return (served.groupBy("_row", *keep, "size", "source_size", "target")
            .agg(F.sum(taken).alias("taken"), F.min("_finish").alias("finish")).drop("_row"))
