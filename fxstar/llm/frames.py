"""Reading, pinning and keying tables, shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.session import checkpoint_root, join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from that copy, so
    that neither a lost executor nor a second use repeats the work before it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Rows of a few numbers each that are worth a task of their own, and the fewest partitions of a table.
TASK_ROWS, LEAST_PARTITIONS = 50_000, 8


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has about so many narrow rows, in as many partitions as these are worth. Steps that
    shuffle a small table again and again would else spend their time, and a file or more of
    disk each, on tasks with next to nothing to do."""
    return df.coalesce(max(LEAST_PARTITIONS, -(-rows // TASK_ROWS)))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``key``, which stands for both in joins. Rows that
    repeat both share a key, and null ids are keys like any other."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


_shipped: set[str] = set()


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this package, which is first sent to the
    executors once per application, as they may not have it installed."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


def keep_rows(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``, with their columns as they are. With
    ``once``, one row stands for all that share a key."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), F.xxhash64("doc_id", "text").alias("key"))
    rows = rows.join(kept.select("key").distinct(), "key", "left_semi")
    return (rows.dropDuplicates(["key"]) if once else rows).select("_doc.*")
