"""Declared schemas of the feeds and warehouse tables.

Feeds are read with these schemas rather than inferred ones, so that a badly
typed file fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_KEY = "product_key"
FACT_KEY = "sale_id"
BUSINESS_KEY = "product_id"

PRICE_QUOTES = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

FX_QUOTES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("fx_rate", T.DoubleType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

PRODUCT_EXTRAS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

RATE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DecimalType(18, 4)),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.ShortType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

FACT_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("price_usd", T.DecimalType(18, 4)),
    T.StructField("fx_rate", T.DecimalType(18, 6)),
    T.StructField("price_local", T.DecimalType(18, 2)),
    T.StructField("volume", T.DecimalType(18, 2)),
    T.StructField("local_currency", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("pipeline_version", T.StringType()),
])

#: Column order of the consolidated table (main columns first).
CONSOLIDATED_COLUMNS = [
    "product_id", "name", "category", "price_usd", "fx_rate", "price_local",
    "local_currency", "date", "processed_at", "landed_at", "rating", "volume",
    "date_extra", "pipeline_version",
]

#: Column order of the consolidated staging table.
STAGING_COLUMNS = [
    "product_id", "name", "price_usd", "fx_rate", "price_local", "local_currency",
    "category", "rating", "volume", "date", "processed_at", "pipeline_version",
    "landed_at", "loaded_at",
]

DIM_COLUMNS = [f.name for f in DIM_PRODUCT.fields]
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
