"""Repairing a warehouse: fresh copies of its tables that keep the declared rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.operators.quality import require_valid_load
from fxstar.operators.repair import ACTION, judged_facts, repaired_versions
from fxstar.plans.warehouse import append_facts
from fxstar.session import join_path


def warehouse_repair(dim: DataFrame, facts: DataFrame, out_dir: str, run_ts) -> DataFrame:
    """Write the repaired dimension and facts under ``out_dir``, and removed facts with their
    reason to quarantine; returns one row per changed or removed row.

    Fails before writing when the repaired tables would still break a rule, such as a key on
    several rows, which no repair can settle.
    """
    versions = repaired_versions(dim, run_ts).checkpoint(eager=True)
    judged = judged_facts(facts, versions).checkpoint(eager=True)
    kept = judged.filter(F.col(ACTION).isNull()).drop(ACTION)
    removed = judged.filter(F.col(ACTION).isNotNull())
    require_valid_load(dim.limit(0), versions.drop(ACTION), kept)

    versions.drop(ACTION).write.parquet(join_path(out_dir, "dim_product"))
    append_facts(kept, join_path(out_dir, "fact_sales"), batch_id="repaired")
    removed.withColumnRenamed(ACTION, "reason").write.parquet(join_path(out_dir, "quarantine", "fact_sales"))
    changed = versions.filter(F.col(ACTION).isNotNull()).select(
        F.lit("product_versions").alias("table_name"), F.col("product_key").alias("row_key"), ACTION, "valid_to", "is_current")
    return changed.unionByName(removed.select(
        F.lit("price_facts").alias("table_name"), F.col("sale_id").alias("row_key"), ACTION), allowMissingColumns=True)
