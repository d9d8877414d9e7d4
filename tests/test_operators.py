"""Operator behaviour on small rows built by the tests, odd rows included."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxstar.operators import cleaning, pricing, reports, staging
from fxstar.operators.keys import assign_keys, dense_positions
from fxstar.plans import ddl

RUN_DATE = dt.date(2024, 1, 2)
RUN_TS = dt.datetime(2024, 1, 3, 0, 0, 0, 123456)


def test_duplicates_are_removed(spark):
    rows = [("CURR_EUR", 1.5), ("CURR_EUR", 1.5), ("CURR_EUR", None), ("CURR_EUR", None), (None, 1.5)]
    df = spark.createDataFrame(rows, "product_id string, price double")
    assert sorted(cleaning.clean(df).collect()) == [("CURR_EUR", 0.0), ("CURR_EUR", 1.5), ("N/A", 1.5)]


def test_fill_runs_after_dedup(spark):
    df = spark.createDataFrame([("a", None), ("a", 0.0), (None, None)], "k string, v double")
    assert sorted(cleaning.clean(df).collect()) == [("a", 0.0), ("a", 0.0)]


def test_nan_counts_as_null_before_dedup(spark):
    df = spark.createDataFrame([("a", float("nan")), ("a", None)], "k string, v double")
    assert cleaning.clean(df).collect() == [("a", 0.0)]
    counts = cleaning.cleaning_counts({"t": df}).first()
    assert (counts.rows_in, counts.duplicates_removed, counts.empty_removed, counts.rows_out) == (2, 1, 0, 1)


def test_local_price_and_currency_label(spark):
    df = spark.createDataFrame([(7, 812.337)], "price_usd bigint, fx_rate double")
    row = pricing.with_local_price(df).first()
    assert row.price_local == 5686.36 and row.local_currency == "ARS"


def test_local_price_needs_both_columns(spark):
    df = spark.createDataFrame([(100,)], "price_usd bigint")
    assert pricing.with_local_price(df).columns == ["price_usd"]


def test_rounding_halves_to_even_in_double_arithmetic(spark):
    df = spark.createDataFrame([(x, 1.0) for x in (0.125, 1.015, 2.675, 0.575, 0.545)],
                               "price_usd double, fx_rate double")
    got = [r.price_local for r in pricing.with_local_price(df).collect()]
    assert got == [0.12, 1.01, 2.68, 0.57, 0.55]


def _products(spark, days):
    return spark.createDataFrame(
        [("P", "p", "c", 2.0, d, dt.datetime(2024, 1, 2)) for d in days],
        "product_id string, name string, category string, price_usd double, date date, "
        "landed_at timestamp_ntz")


def _fx(spark, rows):
    return spark.createDataFrame(
        [(d, "USD", q, r, dt.datetime(2024, 1, 2)) for d, q, r in rows],
        "date date, base_currency string, quote_currency string, fx_rate double, "
        "landed_at timestamp_ntz")


EXTRAS = "product_id string, rating string, volume double, date date"


def test_fallback_rate_only_when_currency_absent_and_only_today(spark):
    products = _products(spark, [RUN_DATE, RUN_DATE - dt.timedelta(days=1)])
    fx = _fx(spark, [(RUN_DATE, "EUR", 0.9)])
    extras = spark.createDataFrame([], EXTRAS)
    rows = pricing.consolidate(products, fx, extras, "ARS", RUN_DATE, RUN_TS).collect()
    by_date = {r.date: r.fx_rate for r in rows}
    assert by_date == {RUN_DATE: 1.0, RUN_DATE - dt.timedelta(days=1): None}
    assert {r.processed_at for r in rows} == {RUN_TS.replace(microsecond=0)}


def test_products_without_a_date_take_that_of_the_run(spark):
    products = _products(spark, [RUN_DATE - dt.timedelta(days=9)]).drop("date")
    fx = _fx(spark, [(RUN_DATE, "ARS", 900.0), (RUN_DATE - dt.timedelta(days=9), "ARS", 800.0)])
    extras = spark.createDataFrame([], EXTRAS)
    rows = pricing.consolidate(products, fx, extras, "ARS", RUN_DATE, RUN_TS).collect()
    assert [(r.date, r.fx_rate, r.price_local) for r in rows] == [(RUN_DATE, 900.0, 1800.0)]


def test_two_bases_double_rows_and_case_matters(spark):
    products = _products(spark, [RUN_DATE])
    fx = _fx(spark, [(RUN_DATE, "ARS", 1000.0), (RUN_DATE, "ARS", 1001.0), (RUN_DATE, "ars ", 5.0)])
    extras = spark.createDataFrame([("P", "A", 10.0, RUN_DATE), ("P", "B", 20.0, None)], EXTRAS)
    rows = pricing.consolidate(products, fx, extras, "ARS", RUN_DATE, RUN_TS).collect()
    assert sorted(r.price_local for r in rows) == [2000.0, 2000.0, 2002.0, 2002.0]
    by_date = pricing.consolidate(products, fx, extras, "ARS", RUN_DATE, RUN_TS,
                                  extras_on_date=True).collect()
    assert sorted((r.fx_rate, r.rating) for r in by_date) == [(1000.0, "A"), (1001.0, "A")]


def test_median_is_exact_and_skips_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    row = reports.column_stats(df, ["x"]).first()
    assert (row.n, row.min, row.max, row.median) == (4, 1.0, 10.0, 2.5)
    assert math.isclose(row.mean, 4.0)
    empty = reports.column_stats(df.filter("x > 100"), ["x"]).first()
    assert (empty.n, empty.min, empty.mean, empty.median) == (0, None, None, None)


def test_approximate_median_rank_is_near_the_middle(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    m = reports.column_stats(df, ["x"], approx_median=True).first().median
    below = sum(v < m for v in values)
    above = sum(v > m for v in values)
    assert below <= len(values) / 2 + 0.01 * len(values)
    assert above <= len(values) / 2 + 0.01 * len(values)


def test_category_rank_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), (None,)], "category string")
    rows = [tuple(r) for r in reports.category_counts(df).orderBy("rank").collect()]
    assert rows == [("a", 2, 1), ("B", 1, 2), ("b", 1, 3)]


def test_keys_are_dense_and_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v"))
    keyed = assign_keys(df, "k", ["v"], start_after=100, num_partitions=7).collect()
    assert sorted((r.v, r.k) for r in keyed) == [(v, v + 101) for v in range(5000)]
    ranked = dense_positions(spark.range(0).select(F.col("id").alias("v")), ["v"])
    assert ranked.count() == 0


def test_staging_rounds_half_up_and_quarantines_misfits(spark):
    cons = spark.createDataFrame(
        [("P1", "n", "c", 0.125, 1.0, 1.015, "ARS", RUN_DATE, None, None, None, None, "1.0"),
         ("P2" * 30, "n", "c", 1.0, 1.0, 1.0, "ARS", RUN_DATE, None, None, "A", 1.0, "1.0"),
         ("P3", "n", "c", 1e15, 1.0, 1e17, "ARS", RUN_DATE, None, None, None, float("nan"), "1.0")],
        "product_id string, name string, category string, price_usd double, fx_rate double, "
        "price_local double, local_currency string, date date, processed_at timestamp_ntz, "
        "landed_at timestamp_ntz, rating string, volume double, pipeline_version string")
    conformed = staging.conform_consolidated(cons, RUN_TS)
    good = staging.fits(conformed).collect()
    assert [(r.product_id, r.price_usd, r.price_local) for r in good] == [
        ("P1", Decimal("0.1250"), Decimal("1.02"))]
    bad = sorted((r.product_id[:2], r.rule, r.length) for r in staging.misfits(conformed).collect())
    assert bad == [("P2", "product_id_length", 60), ("P3", "price_local_overflow", None),
                   ("P3", "price_usd_overflow", None)]
    listed = sorted((r.rule, r.length) for r in staging.staging_violations(cons).collect())
    assert listed == [("price_local_overflow", None), ("price_usd_overflow", None),
                      ("product_id_length", 60)]


def test_staging_load_fails_before_writing_on_empty_input(spark, scratch):
    cons = spark.createDataFrame([], "product_id string, price_usd double")
    with pytest.raises(staging.EmptyInput):
        staging.staging_load(cons, RUN_TS, f"{scratch}/s", f"{scratch}/q")
    import os
    assert not os.path.exists(f"{scratch}/s")


# Made-up API responses for the parser tests.
BODIES = [
    (1, "latest", 200, None, '{"rates":{"USD":1,"ARS":1000,"EUR":0.8,"ZRO":0,"TNY":50000,"BAD":null,"TXT":"x"}}'),
    (2, "crypto", 200, None, '{"data":{"rates":{"ZED":"1.5","ABC":"0.00002"}}}'),
    (3, "latest", 200, None, "{}"),
    (4, "latest", 200, None, "{oops"),
    (5, "latest", 500, "HTTP 500", "<html></html>"),
    (6, "latest", None, "Timeout after 30s", None),
    (7, "latest", None, "connection reset by peer", None),
    (8, "latest", 200, None, '{"rates":{}}'),
]


def _payloads(spark):
    return spark.createDataFrame(
        [(i, e, f"https://rates.example/{e}", s, err, b, dt.datetime(2024, 1, 5, 10)) for i, e, s, err, b in BODIES],
        "payload_id bigint, endpoint string, url string, status int, error string, body string, "
        "fetched_at timestamp_ntz")


def test_warehouse_tables_carry_defaults(spark, scratch):
    ddl.create_tables(spark, scratch, RUN_TS, database="fxstar_test")
    cols = ddl.table_contents(spark, RUN_TS, database="fxstar_test").collect()
    assert {r.table_name for r in cols} == set(ddl.TABLES)
    spark.sql("INSERT INTO fxstar_test.dim_product (product_key, product_id, valid_from) "
              "VALUES (1, 'P', DATE'2024-01-01')")
    row = spark.table("fxstar_test.dim_product").first()
    assert row.is_current == 1 and row.created_at == RUN_TS


def test_mean_holds_for_huge_and_tiny_values(spark):
    def mean(values):
        return reports.column_stats(spark.createDataFrame([(v,) for v in values], "x double"), ["x"]).first()["mean"]
    assert mean([2e20, 1.0]) == 1e20
    assert mean([9e19] * 4) == 9e19
    assert mean([4e-19]) == 4e-19


def test_median_of_mostly_equal_values(spark):
    df = spark.createDataFrame([(0.0,)] * 90 + [(float(i),) for i in range(1, 11)], "x double")
    assert reports.column_stats(df, ["x"]).first()["median"] == 0.0
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (7.0,), (9.0,), (9.5,)], "x double")
    assert reports.column_stats(df, ["x"]).first()["median"] == 4.5


def test_category_ranks_without_exchange_reuse(spark):
    df = spark.range(3000).selectExpr("cast(id as string) category")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = [r["rank"] for r in reports.category_counts(df).collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(ranks) == list(range(1, 3001))


def test_monthly_candles_and_price_moves(spark):
    day, at = dt.date, lambda h: dt.datetime(2024, 1, 5, h)
    rows = [("P", day(2024, 1, 5), at(9), 2.0, 10.0, 20.0), ("P", day(2024, 1, 5), at(11), 3.0, 0.0, 0.0),
            ("P", day(2024, 1, 9), None, 1.0, 10.0, 10.0), ("P", day(2024, 2, 1), at(9), 0.0, 10.0, 0.0)]
    df = spark.createDataFrame(rows, "product_id string, date date, landed_at timestamp_ntz, price_usd double, fx_rate double, price_local double")
    assert [tuple(r) for r in reports.monthly_candles(df).collect()] == [
        ("P", day(2024, 1, 1), 2, 2.0, 3.0, 1.0, 1.0, 20.0, 20.0, 10.0, 10.0)]
    prices = [(1, "5"), (2, "0"), (3, "8"), (4, "5"), (5, "6")]
    daily = spark.createDataFrame([("P", day(2024, 1, d), Decimal(p)) for d, p in prices], "product_id string, date date, price_usd decimal(18,4)")
    moved = reports.price_moves(daily).first()
    assert (moved.date, moved.previous_date, moved.price_move) == (day(2024, 1, 3), day(2024, 1, 1), Decimal(3))


def test_cleaning_by_columns_equals_plain_cleaning(spark):
    # Rows made up for the test: missing ids beside the text that stands for them.
    rows = [(None, 1.0), ("N/A", 1.0), ("N/A", 1.0), (None, 1.0), (None, None), (None, None), ("A", float("nan")), ("A", None)]
    df = spark.createDataFrame(rows, "product_id string, price_usd double")
    plain = sorted(cleaning.clean(df).collect())
    assert sorted(cleaning.clean(df, by=("product_id",)).collect()) == plain == [("A", 0.0), ("N/A", 1.0), ("N/A", 1.0)]


def test_daily_representatives_shuffle_the_price_feed_once(spark, sf001):
    from fxstar.operators import backfill
    from fxstar.sources.feeds import read_feeds
    feeds = read_feeds(spark, sf001)
    staged = backfill.staged_history(feeds.products, feeds.fx, feeds.extras.limit(0), run_ts="2024-01-02")
    plan = backfill.daily_representatives(staged)._jdf.queryExecution().executedPlan().toString()
    scans_price_feed = plan[:plan.index("price_quotes.parquet")]
    assert scans_price_feed.count("Exchange hashpartitioning") == 1


def test_monthly_candles_shuffle_the_price_feed_no_more_than_twice(spark, sf001):
    from fxstar.sources.feeds import read_feeds
    feeds = read_feeds(spark, sf001)
    rows = pricing.consolidate(feeds.products, feeds.fx, feeds.extras.limit(0), run_date=dt.date(2024, 1, 1), run_ts=dt.datetime(2024, 1, 2))
    plan = reports.monthly_candles(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan[:plan.index("price_quotes.parquet")].count("Exchange hashpartitioning") == 2
