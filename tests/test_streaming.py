"""Streams over landed files split by landing time, with a restart in the middle,
against the batch jobs over the whole table."""

import datetime as dt
import os
import shutil
from collections import Counter

import pyarrow as pa
import pytest
import pyarrow.parquet as pq

from fxstar import schemas
from fxstar.operators import  pricing
from fxstar.plans.params import default_params
from fxstar.sources.feeds import read_feeds, read_table


def split_files(src, order_col, parts, folder, repeat_first_rows=0):
    """Write ``src`` as ``parts`` files in ``order_col`` order (NULLs first) under
    ``folder``/staged; optionally repeat some early rows in the last file."""
    table = pq.read_table(src)
    df = table.to_pandas()
    df = df.sort_values(order_col, na_position="first", kind="stable").reset_index(drop=True)
    staged = os.path.join(folder, "staged")
    os.makedirs(staged, exist_ok=True)
    size = -(-len(df) // parts)
    paths = []
    for i in range(parts):
        chunk = df.iloc[i * size:(i + 1) * size]
        if i == parts - 1 and repeat_first_rows:
            chunk = chunk._append(df.iloc[:repeat_first_rows])
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(landing, os.path.basename(p)))


def _versions(df):
    return Counter((r.product_id, r.name, r.category, r.base_price, r.valid_from, r.valid_to,
                    r.is_current) for r in df.collect())


def _facts_by_version(fact_df, dim_df):
    dim = dim_df.select("product_key", "product_id", "valid_from")
    joined = fact_df.join(dim, "product_key")
    cols = ["product_id", "valid_from", "date_key", "price_usd", "fx_rate", "price_local",
            "volume", "local_currency", "rating", "pipeline_version"]
    return Counter(tuple(r) for r in joined.select(*cols).collect())


def test_unique_rows_are_consolidated_without_another_shuffle(spark):
    """Rows already known to be unique are only filled; those that filling makes equal all stay."""
    day = dt.date(2024, 1, 2)
    rows = [("A", "a", None, 1.0, day, None), ("A", "a", "N/A", 1.0, day, None), (None, "x", None, None, day, None)]
    products = spark.createDataFrame(rows, schemas.PRICE_QUOTES)
    fx = spark.createDataFrame([(day, "USD", "ARS", 800.0, None)], schemas.FX_QUOTES)
    extras = spark.createDataFrame([], schemas.PRODUCT_EXTRAS)
    run = lambda **known: pricing.consolidate(products, fx, extras, "ARS", day, dt.datetime(2024, 1, 3), **known)
    known = run(products_unique=True)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan(run()) and "REPARTITION_BY_COL" not in plan(known)
    assert sorted(map(repr, known.collect())) == sorted(map(repr, run().collect()))
    assert known.count() == 3
