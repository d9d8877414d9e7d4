"""Dense ranks and surrogate keys without a global window.

Rows are range-partitioned on the ordering, sorted within each partition and
pinned with a reliable checkpoint, so a retried task sees the same positions.
A row's rank is its position within its partition plus the number of rows in
all earlier partitions; those per-partition offsets form a table with one row
per partition, which is safe to broadcast. No task ever holds more than one
partition's rows, however large the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstar.session import checkpoint_root

_PART, _POS, _RANK = "_fx_part", "_fx_pos", "_fx_rank"


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_positions(df: DataFrame, order: list[Column | str],
                    num_partitions: int | None = None, rank_col: str = _RANK,
                    pin: bool = True) -> DataFrame:
    """Add ``rank_col``: 1, 2, 3, ... in ``order``. Ties get distinct ranks in an
    unspecified order, so give a total order when the ranks must be stable.

    ``pin=False`` skips the checkpoint; use it only where rows that tie are
    interchangeable (ranks of values, not keys that other tables refer to).
    """
    n = _num_partitions(df, num_partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumns({
        _PART: F.spark_partition_id(),
        "_fx_mid": F.monotonically_increasing_id(),
    })
    tagged = (tagged.withColumn(_POS, F.col("_fx_mid")
                                - F.shiftleft(F.col(_PART).cast("long"), 33))
                    .drop("_fx_mid"))
    if pin:
        checkpoint_root(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_fx_n"))
                     .select(_PART, F.coalesce(F.sum("_fx_n").over(earlier), F.lit(0))
                             .alias("_fx_offset")))
    return (tagged.join(F.broadcast(offsets), _PART)
                  .withColumn(rank_col, F.col("_fx_offset") + F.col(_POS) + 1)
                  .drop(_PART, _POS, "_fx_offset"))


def assign_keys(df: DataFrame, key_col: str, order: list[Column | str], start_after: int,
                num_partitions: int | None = None) -> DataFrame:
    """Add unique, increasing keys ``start_after + 1, start_after + 2, ...``."""
    ranked = dense_positions(df, order, num_partitions, rank_col="_fx_k")
    return (ranked.withColumn(key_col, (F.col("_fx_k") + F.lit(int(start_after))).cast("long"))
                  .drop("_fx_k"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key, 0 for an empty table."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
