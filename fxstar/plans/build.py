"""Building a whole warehouse from landed API responses, through the catalog's tables.

Everything is derived and checked first. Only then are the tables created and filled, so a
source without rows, or a broken rule, leaves the existing tables as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.functions.dates import date_from_key
from fxstar.operators import backfill, facts
from fxstar.operators.pricing import DEFAULT_CURRENCY
from fxstar.operators.quality import require_valid_load
from fxstar.plans.ddl import DATABASE, create_tables, fill_tables, split_misfits
from fxstar.schemas import DIM_PRODUCT
from fxstar.sources.feeds import Feeds
from fxstar.sources.payloads import EmptySource, feeds_from_rates


def warehouse_build(payloads: DataFrame, root: str, run_ts: dt.datetime, currency: str = DEFAULT_CURRENCY,
                    database: str = DATABASE) -> DataFrame:
    """Stage, merge and load every date that the responses cover into fresh tables at ``root``;
    returns each fact with its product version, read back from the tables."""
    spark = payloads.sparkSession
    pinned = {name: df.checkpoint(eager=True) for name, df in feeds_from_rates(payloads).named().items()}
    empty = [name for name, df in pinned.items() if df.isEmpty()]
    if empty:
        raise EmptySource(f"no rows extracted for {', '.join(empty)}")
    feeds = Feeds(**pinned)
    history = backfill.consolidated_history(feeds.products, feeds.fx, feeds.extras, currency, run_ts)
    ready = {"staging_products": feeds.products, "staging_fx": feeds.fx, "staging_extras": feeds.extras,
             "staging_consolidated": history}
    ready = {name: split_misfits(df, name, run_ts) for name, df in ready.items()}

    staged, nothing = ready["staging_consolidated"][0], spark.createDataFrame([], DIM_PRODUCT)
    dim = backfill.scd2_backfill(nothing, staged, run_ts).checkpoint(eager=True)
    sales = facts.fact_backfill(staged, dim, run_ts, 0).withColumn("batch_id", F.lit("build"))
    ready |= {"dim_product": split_misfits(dim, "dim_product", run_ts), "fact_sales": split_misfits(sales, "fact_sales", run_ts)}
    require_valid_load(nothing, ready["dim_product"][0], ready["fact_sales"][0])

    create_tables(spark, root, run_ts, database)
    fill_tables(spark, root, ready, database)
    versions = spark.table(f"{database}.dim_product").select(
        "product_key", "product_id", "name", "category", "base_price", "valid_from", "valid_to", "is_current")
    return (spark.table(f"{database}.fact_sales").join(versions, "product_key")
            .select("product_id", date_from_key("date_key").alias("date"), "price_usd", "fx_rate", "price_local",
                    "local_currency", "name", "category", "base_price", "valid_from", "valid_to", "is_current"))
