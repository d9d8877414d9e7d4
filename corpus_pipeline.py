"""Turns raw documents into a training mix, one stage after another.

Every stage reads the documents that the one before it kept and returns those it keeps,
with the same columns; the last adds how much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm import decontamination, lines, mixing, near_duplicates, quality
from fxstar.llm.frames import keep_rows, read_table
from fxstar.session import new_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the quality limits of their language and source."""
    measured = quality.judge(docs.select("lang", "source", "text", F.xxhash64("doc_id", "text").alias("key")), ["key"])
    return keep_rows(docs, measured.where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds, and documents left without a word."""
    left = lines.remove_repeats(docs.select("doc_id", "text", F.struct("*").alias("_doc")))
    changed, old = F.col("n_removed") > 0, F.col("_doc")
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text")).otherwise(old["n_chars"]) if "n_chars" in docs.columns else None}
    return (left.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(new.get(c, old[c]).alias(c) for c in docs.columns)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document of each group of near duplicates, once if its row repeats.
    Documents that overlap by 80 percent or more count as near duplicates."""
    return keep_rows(docs, near_duplicates.near_duplicates(docs, percent=80).where("key = keeper"), once=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = docs.select(F.struct("*").alias("_doc"), "text")
    found = decontamination.find_items(rows, read_table(spark, sf_dir, "benchmark"), ["_doc"])
    return found.where(F.size("items") == 0).select("_doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the words taken of each (``mix_words``, repeats counted)
    and its place in the order of the mix (``mix_finish``). These replace columns of the same names."""
    mixed = mixing.mix(docs.select("source", "text", F.xxhash64("doc_id", "text").alias("key")), ["key"])
    taken = mixed.where("taken > 0").groupBy("key").agg(F.max("taken").alias("mix_words"), F.min("finish").alias("mix_finish"))
    rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64("doc_id", "text").alias("key"))
    own = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("mix_words", "mix_finish")]
    return rows.join(taken, "key").select(*own, "mix_words", "mix_finish")


STAGES = [("quality", drop_low_quality), ("repeated lines", drop_repeated_lines), ("near duplicates", drop_near_duplicates),
          ("benchmark leaks", drop_benchmark_leaks), ("source mix", mix_sources)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to a table of its own that
    the next one reads, so that a lost executor never costs more than the stage at work."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
