"""Conforming rows to the staging schemas, with quarantine instead of truncation.

A value that does not fit -- text longer than its column, a number too large
for its decimal -- sends the whole row to quarantine with the rule it broke.
Nothing is truncated and nothing fails half-way through a write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstar.functions.dates import ts_ntz
from fxstar.functions.numeric import decimal_overflows, to_decimal
from fxstar.schemas import STAGING_COLUMNS

VIOLATIONS = "_violations"


@dataclass(frozen=True)
class StagingRules:
    """Maximum text lengths (in characters) and decimal types of a staging table."""

    lengths: dict[str, int]
    decimals: dict[str, tuple[int, int]]


#: Column limits of the consolidated staging table.
CONSOLIDATED_RULES = StagingRules(
    lengths={"product_id": 50, "name": 200, "category": 100, "local_currency": 10,
             "rating": 10, "pipeline_version": 10},
    decimals={"price_usd": (18, 4), "fx_rate": (18, 6), "price_local": (18, 2),
              "volume": (18, 2)},
)

#: Column limits of the three raw staging tables.
RAW_RULES = {
    "staging_products": StagingRules(
        lengths={"product_id": 50, "name": 200, "category": 100},
        decimals={"price_usd": (18, 4)}),
    "staging_fx": StagingRules(
        lengths={"base_currency": 10, "quote_currency": 10},
        decimals={"fx_rate": (18, 6)}),
    "staging_extras": StagingRules(
        lengths={"product_id": 50, "rating": 10},
        decimals={"volume": (18, 2)}),
}

#: Columns kept in each raw staging table, in order (loaded_at is added last).
RAW_COLUMNS = {
    "staging_products": ["product_id", "name", "price_usd", "category", "date"],
    "staging_fx": ["date", "base_currency", "quote_currency", "fx_rate"],
    "staging_extras": ["product_id", "rating", "volume", "date"],
}

_VIOLATION_TYPE = "array<struct<rule:string,length:int>>"


def violations_column(df: DataFrame, rules: StagingRules) -> Column:
    """Array of (rule, length) for every rule a row breaks; empty when it fits."""
    checks = []
    for c, limit in rules.lengths.items():
        if c in df.columns:
            n = F.length(F.col(c))
            checks.append(F.when(n > limit, F.struct(F.lit(f"{c}_length").alias("rule"),
                                                     n.cast("int").alias("length"))))
    for c, (p, s) in rules.decimals.items():
        if c in df.columns:
            checks.append(F.when(decimal_overflows(c, p, s),
                                 F.struct(F.lit(f"{c}_overflow").alias("rule"),
                                          F.lit(None).cast("int").alias("length"))))
    if not checks:
        return F.array().cast(_VIOLATION_TYPE)
    return F.filter(F.array(*checks), lambda x: x.isNotNull()).cast(_VIOLATION_TYPE)


def conform(df: DataFrame, rules: StagingRules, run_ts, columns: list[str] | None = None) -> DataFrame:
    """Cast to the staging types, stamp ``loaded_at`` and attach ``_violations``.

    Doubles become decimals half away from zero from their shortest decimal
    form; NaN becomes NULL.
    """
    checked = df.withColumn(VIOLATIONS, violations_column(df, rules))
    typed = checked.withColumns({c: to_decimal(c, p, s) for c, (p, s) in rules.decimals.items()
                                 if c in df.columns})
    typed = typed.withColumn("loaded_at", ts_ntz(run_ts))
    keep = [c for c in (columns or df.columns) if c in typed.columns]
    if "loaded_at" not in keep:
        keep.append("loaded_at")
    return typed.select(*keep, VIOLATIONS)


def conform_consolidated(consolidated: DataFrame, run_ts) -> DataFrame:
    """Consolidated rows in staging types, ``date_extra`` dropped, ``landed_at`` kept."""
    return conform(consolidated, CONSOLIDATED_RULES, run_ts, STAGING_COLUMNS)


def fits(df: DataFrame) -> DataFrame:
    return df.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


def misfits(df: DataFrame) -> DataFrame:
    """One row per rejected row and broken rule."""
    return (df.filter(F.size(VIOLATIONS) > 0)
              .withColumn("_v", F.explode(VIOLATIONS))
              .drop(VIOLATIONS)
              .withColumns({"rule": F.col("_v.rule"), "length": F.col("_v.length")})
              .drop("_v"))


def staging_violations(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows that do not fit staging, one row per broken rule."""
    checked = consolidated.select("product_id", "date",
                                  violations_column(consolidated, CONSOLIDATED_RULES).alias("v"))
    return (checked.filter(F.size("v") > 0)
                   .select("product_id", "date", F.explode("v").alias("x"))
                   .select("product_id", "date", F.col("x.rule").alias("rule"),
                           F.col("x.length").alias("length")))


def staged_rows(consolidated: DataFrame, run_ts) -> DataFrame:
    """The rows staging would write, without writing them."""
    return fits(conform_consolidated(consolidated, run_ts))


class EmptyInput(ValueError):
    """A required input has no rows."""


def require_rows(df: DataFrame, name: str) -> None:
    """Fail, naming the input, when ``df`` is empty."""
    if df.isEmpty():
        raise EmptyInput(f"{name} has no rows")


def write_staging(conformed: DataFrame, staging_path: str, quarantine_path: str,
                  require_input: bool = False) -> int:
    """Write fitting rows over the staging table and misfits to quarantine.

    The conformed rows are checkpointed once, so consolidation runs once and
    the emptiness check and both writes read the same validated rows. With
    ``require_input``, an empty input fails before anything is written.
    Returns the staged row count.
    """
    pinned = conformed.checkpoint(eager=True)
    if require_input:
        require_rows(pinned, "consolidated input")
    misfits(pinned).write.mode("overwrite").parquet(quarantine_path)
    good = fits(pinned)
    good.write.mode("overwrite").parquet(staging_path)
    return good.count()


def staging_load(consolidated: DataFrame, run_ts, staging_path: str,
                 quarantine_path: str) -> DataFrame:
    """Conform, quarantine misfits, overwrite staging and return what was written."""
    write_staging(conform_consolidated(consolidated, run_ts), staging_path, quarantine_path,
                  require_input=True)
    return consolidated.sparkSession.read.parquet(staging_path)


def raw_staging_load(feeds: dict[str, DataFrame], run_ts, out_dir: str) -> DataFrame:
    """Land the raw feeds as typed staging tables with rejects in quarantine.

    ``feeds`` maps "products", "fx" and "extras" to their DataFrames. No dedup
    and no filling: rows are kept as landed unless a value does not fit.
    """
    names = {"products": "staging_products", "fx": "staging_fx", "extras": "staging_extras"}
    rows = []
    for source, table in names.items():
        conformed = conform(feeds[source], RAW_RULES[table], run_ts, RAW_COLUMNS[table])
        pinned = conformed.checkpoint(eager=True)
        fits(pinned).write.mode("overwrite").parquet(f"{out_dir}/{table}")
        misfits(pinned).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}")
        rows.append(pinned.agg(
            F.count_if(F.size(VIOLATIONS) == 0).cast("bigint").alias("rows_loaded"),
            F.count_if(F.size(VIOLATIONS) > 0).cast("bigint").alias("rows_rejected"))
            .select(F.lit(table).alias("table_name"), "rows_loaded", "rows_rejected"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
