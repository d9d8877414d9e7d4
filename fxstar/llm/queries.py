"""The text operators applied to the tables of a data folder, each with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm import (byte_passages, decontamination, hosts, licenses, lines, mixing, near_duplicates, pages, quality, toxicity,
                        whitening, word_passages)
from fxstar.llm.frames import read_table

#: Addresses that are allowed or blocked whatever the host's reputation.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is kept as not toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).withColumn("kept", ~F.col("toxic"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one kept of it."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document under quality limits per language and source."""
    return (quality.judge(read_table(spark, folder, "documents"), ["doc_id"])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_echo_words"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that it shares, line by line, with an earlier one."""
    return lines.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's reputation.

    Outcomes are those of labelled documents: a page's url ends in the number of the document
    that was made from it. Low quality and toxic documents count as bad.
    """
    crawled = read_table(spark, folder, "pages")
    labels = read_table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    number = F.regexp_extract(hosts.address_parts(F.col("url"))[1], r"/(\d{1,18})(?:\.html|/)?$", 1)
    labelled = crawled.select("url", number.try_cast("long").alias("doc_id")).join(labels, "doc_id")
    return hosts.judge(crawled, labelled, URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document. Documents with any are not kept."""
    found = decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.size("items").cast("long").alias("n_items"), F.col("items.item_id").alias("item_ids"),
                        (F.size("items") == 0).alias("kept"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 in turn takes of each document."""
    return (mixing.mix(read_table(spark, folder, "documents"), ["doc_id"])
            .select("doc_id", "size", "source_size", "target", "taken", "finish"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(read_table(spark, folder, "pages"), ["page_id", "url"])


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    return (word_passages.remove_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def repeated_byte_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without stretches of 100 bytes that begin earlier."""
    return (byte_passages.remove_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the four components in which embeddings differ most."""
    return (whitening.whiten(read_table(spark, folder, "embeddings"), ["vec_id"])
            .withColumn("deviation", F.col("deviation").cast("long")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, in a phrase or by a notice that it holds."""
    return licenses.scan(read_table(spark, folder, "documents"), ["doc_id"])
