"""Bringing a damaged dimension and fact table back under their rules.

Both repairs are fixed points: applied to their own result, they change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.functions.dates import ts_ntz
from fxstar.operators.facts import with_first_load

ACTION = "action"


def repaired_versions(dim: DataFrame, run_ts) -> DataFrame:
    """Every dimension row after the repair, with ``action``: "closed" for versions closed here,
    "flag_set" for others that changed, else NULL.

    A missing current flag follows from valid_to. Of several current versions of a product the one
    that opened last stays (then the larger key); the others end the day before it opened.
    """
    flag = F.coalesce("is_current", F.when(F.col("valid_to").isNull(), 1).otherwise(0)).cast("smallint")
    flagged = dim.withColumn("_flag", flag)
    keep = (flagged.filter(F.col("_flag") == 1).groupBy("product_id")
            .agg(F.max(F.struct("valid_from", "product_key")).alias("_keep")))
    joined = flagged.join(keep.withColumn("_id", F.col("product_id")).drop("product_id"),
                          F.col("product_id").eqNullSafe(F.col("_id")), "left")
    closes = (F.col("_flag") == 1) & (F.struct("valid_from", "product_key") != F.col("_keep"))
    changed = F.when(closes, "closed").when(F.col("is_current").isNull(), "flag_set")
    return joined.withColumn(ACTION, changed).withColumns({
        "valid_to": F.when(closes, F.date_sub(F.col("_keep.valid_from"), 1)).otherwise(F.col("valid_to")),
        "is_current": F.when(closes, F.lit(0)).otherwise(F.col("_flag")).cast("smallint"),
        "updated_at": F.when(F.col(ACTION).isNotNull(), ts_ntz(run_ts)).otherwise(F.col("updated_at")),
    }).select(*dim.columns, ACTION)


def judged_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact with ``action``: "reloaded" when an earlier load of the same date already brought
    it, else "orphan" when its key matches no version, else NULL."""
    known = dim.select("product_key", F.lit(True).alias("_known")).distinct()
    reloaded = F.col("loaded_at") > F.col("_first")
    return (with_first_load(facts).join(known, "product_key", "left")
            .withColumn(ACTION, F.when(reloaded, "reloaded").when(F.col("_known").isNull(), "orphan"))
            .select(*facts.columns, ACTION))
