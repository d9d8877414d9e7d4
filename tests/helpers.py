"""Comparing Spark results with DuckDB over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["price_quotes", "fx_quotes", "product_extras", "rate_payloads", "product_versions",
          "price_facts"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v, digits):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), digits)
    except ImportError:
        pass
    return v


def rows_of(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql, digits=6):
    got, want = rows_of(spark_df, digits), duck_rows(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
