"""Warehouse table definitions: staging, the product dimension and the fact table.

Tables are external Parquet tables in the session catalog, each at its own
location under the warehouse folder, with column types, defaults and
comments. Spark accepts NOT NULL on these tables without enforcing it, so
required columns are checked by the constraint check instead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.functions.dates import as_datetime, ts_ntz
from fxstar.operators.backfill import consolidated_history
from fxstar.operators.staging import VIOLATIONS, StagingRules, conform, fits, misfits
from fxstar.sources.feeds import Feeds

DATABASE = "fxstar_wh"

# (column, type, default or None, comment) per table; "{run_ts}" is the load time.
TABLES = {
    "staging_products": ("Raw product prices as landed, one row per product and date", [
        ("product_id", "VARCHAR(50)", None, "Product id, CURR_ or CRYPTO_ prefixed"),
        ("name", "VARCHAR(200)", None, "Product name"),
        ("price_usd", "DECIMAL(18,4)", None, "Price in USD"),
        ("category", "VARCHAR(100)", None, "Product category"),
        ("date", "DATE", None, "Observation date"),
        ("loaded_at", "TIMESTAMP_NTZ", "{run_ts}", "Load time"),
    ], []),
    "staging_fx": ("Raw exchange rates as landed", [
        ("date", "DATE", None, "Rate date"),
        ("base_currency", "VARCHAR(10)", None, "Base currency"),
        ("quote_currency", "VARCHAR(10)", None, "Quote currency"),
        ("fx_rate", "DECIMAL(18,6)", None, "Units of quote currency per base unit"),
        ("loaded_at", "TIMESTAMP_NTZ", "{run_ts}", "Load time"),
    ], []),
    "staging_extras": ("Raw product extras as landed", [
        ("product_id", "VARCHAR(50)", None, "Product id"),
        ("rating", "VARCHAR(10)", None, "Rating"),
        ("volume", "DECIMAL(18,2)", None, "Trading volume"),
        ("date", "DATE", None, "Observation date"),
        ("loaded_at", "TIMESTAMP_NTZ", "{run_ts}", "Load time"),
    ], []),
    "staging_consolidated": ("Consolidated products of one run, in USD and the local currency", [
        ("product_id", "VARCHAR(50)", None, "Product id"),
        ("name", "VARCHAR(200)", None, "Product name"),
        ("price_usd", "DECIMAL(18,4)", None, "Price in USD"),
        ("fx_rate", "DECIMAL(18,6)", None, "Local rate of the product's date"),
        ("price_local", "DECIMAL(18,2)", None, "Price in the local currency"),
        ("local_currency", "VARCHAR(10)", None, "Local currency code"),
        ("category", "VARCHAR(100)", None, "Product category"),
        ("rating", "VARCHAR(10)", None, "Rating from the extras feed"),
        ("volume", "DECIMAL(18,2)", None, "Volume from the extras feed"),
        ("date", "DATE", None, "Observation date"),
        ("processed_at", "TIMESTAMP_NTZ", None, "Processing time, whole seconds"),
        ("pipeline_version", "VARCHAR(10)", None, "Version of the transformation"),
        ("landed_at", "TIMESTAMP_NTZ", None, "When the price row arrived"),
        ("loaded_at", "TIMESTAMP_NTZ", "{run_ts}", "Load time"),
    ], []),
    "dim_product": ("Type 2 product dimension: one row per product version", [
        ("product_key", "BIGINT NOT NULL", None, "Surrogate key of the version"),
        ("product_id", "VARCHAR(50) NOT NULL", None, "Business key"),
        ("name", "VARCHAR(200)", None, "Tracked: name"),
        ("category", "VARCHAR(100)", None, "Tracked: category"),
        ("base_price", "DECIMAL(18,4)", None, "Tracked: USD price when the version opened"),
        ("valid_from", "DATE NOT NULL", None, "First day the version is valid"),
        ("valid_to", "DATE", None, "Last day the version is valid (inclusive); NULL while open"),
        ("is_current", "SMALLINT", "1", "1 for the current version, 0 once closed"),
        ("created_at", "TIMESTAMP_NTZ", "{run_ts}", "When the version was opened"),
        ("updated_at", "TIMESTAMP_NTZ", "{run_ts}", "When the version last changed"),
    ], []),
    "fact_sales": ("Daily price facts, each tied to the product version valid that day", [
        ("sale_id", "BIGINT NOT NULL", None, "Surrogate key of the fact"),
        ("product_key", "BIGINT NOT NULL", None, "Version of the product (dim_product)"),
        ("price_usd", "DECIMAL(18,4)", None, "Price in USD"),
        ("fx_rate", "DECIMAL(18,6)", None, "Local rate"),
        ("price_local", "DECIMAL(18,2)", None, "Price in the local currency"),
        ("volume", "DECIMAL(18,2)", None, "Volume"),
        ("local_currency", "VARCHAR(10)", None, "Local currency code"),
        ("rating", "VARCHAR(10)", None, "Rating"),
        ("loaded_at", "TIMESTAMP_NTZ", "{run_ts}", "Load time"),
        ("pipeline_version", "VARCHAR(10)", None, "Version of the transformation"),
        ("batch_id", "STRING", None, "Load batch (run date) that wrote the fact"),
        ("date_key", "INT NOT NULL", None, "Fact date as yyyyMMdd"),
    ], ["batch_id", "date_key"]),
}


def _default_sql(value: str | None, run_ts) -> str:
    if value is None:
        return ""
    if value == "{run_ts}":
        return f" DEFAULT TIMESTAMP_NTZ'{as_datetime(run_ts).isoformat(sep=' ')}'"
    return f" DEFAULT {value}"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ddl(database: str, name: str, location: str, run_ts) -> str:
    comment, columns, partitions = TABLES[name]
    cols = ",\n  ".join(f"{c} {t}{_default_sql(d, run_ts)} COMMENT {_quote(note)}"
                        for c, t, d, note in columns)
    parts = f"\nPARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    return (f"CREATE TABLE {database}.{name} (\n  {cols}\n) USING parquet{parts}\n"
            f"LOCATION {_quote(location)}\nCOMMENT {_quote(comment)}")


def create_tables(spark: SparkSession, root: str, run_ts, database: str = DATABASE) -> None:
    """Drop and recreate every warehouse table definition at ``root``/<table>. Dropping an
    external table removes only its definition."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(table_ddl(database, name, f"{root.rstrip('/')}/{name}", run_ts))


def split_misfits(df: DataFrame, name: str, run_ts) -> tuple[DataFrame, DataFrame]:
    """Rows in the columns and types that table ``name`` declares, and those with a text or number
    that doesn't fit. Both come from one pinned copy, so checks and loads see the same rows."""
    declared = {c: t for c, t, _, _ in TABLES[name][1]}
    width = lambda kind: [(c, [int(n) for n in re.findall(r"\d+", t)]) for c, t in declared.items()
                          if t.startswith(kind) and c in df.columns]
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    rules = StagingRules({c: n for c, (n,) in width("VARCHAR")},
                         {c: (p, s) for c, (p, s) in width("DECIMAL") if c in floats})
    stamped = df if "loaded_at" in df.columns or "loaded_at" not in declared else df.withColumn("loaded_at", ts_ntz(run_ts))
    loaded_at = [F.col("loaded_at").alias("_loaded")] if "loaded_at" in declared else []
    checked = conform(stamped.select(*declared, *loaded_at), rules, run_ts, [*declared, "_loaded"])
    if loaded_at:
        checked = checked.withColumn("loaded_at", F.col("_loaded")).drop("_loaded")
    pinned = checked.select(*declared, VIOLATIONS).checkpoint(eager=True)
    return fits(pinned), misfits(pinned)


def fill_tables(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, DataFrame]],
                database: str = DATABASE) -> None:
    """Load each table's fitting rows through the catalog, and write its misfits to quarantine.
    Partitioned tables are dealt by date, large dates to several tasks."""
    for name, (good, bad) in tables.items():
        bad.write.mode("overwrite").parquet(f"{root.rstrip('/')}/quarantine/{name}")
        partitions = TABLES[name][2]
        dealt = good.hint("rebalance", *partitions) if partitions else good
        dealt.write.insertInto(f"{database}.{name}", overwrite=True)


def table_contents(spark: SparkSession, run_ts, database: str = DATABASE) -> DataFrame:
    """One row per column with its type, default and comment as the catalog holds them, the
    table's rows, and how many of them have a value there."""
    rows = []
    for name, (_, columns, _) in TABLES.items():
        defaults = {c: _default_sql(d, run_ts).replace(" DEFAULT ", "") or None
                    for c, _, d, _ in columns}
        counts = spark.table(f"{database}.{name}").agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c, _, _, _ in columns]).first()
        for col in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, col.name, col.dataType, defaults.get(col.name), col.description,
                         bool(col.isPartition), counts["_rows"], counts[col.name]))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "default_value string, comment string, is_partition boolean, "
                                       "n_rows bigint, n_values bigint")


def warehouse_tables(feeds: Feeds, dim: DataFrame, facts: DataFrame, root: str, run_ts,
                     database: str = DATABASE) -> DataFrame:
    """Recreate the warehouse tables and load them: the raw staging tables from the feeds, the
    consolidated one as every date's staging load would fill it, the dimension and the facts from
    the given tables. Returns what each column then holds."""
    spark = dim.sparkSession
    loads = {"staging_products": feeds.products, "staging_fx": feeds.fx, "staging_extras": feeds.extras,
             "staging_consolidated": consolidated_history(feeds.products, feeds.fx, feeds.extras, run_ts=run_ts),
             "dim_product": dim, "fact_sales": facts.withColumn("batch_id", F.lit("initial"))}
    ready = {name: split_misfits(df, name, run_ts) for name, df in loads.items()}
    create_tables(spark, root, run_ts, database)
    fill_tables(spark, root, ready, database)
    return table_contents(spark, run_ts, database)
