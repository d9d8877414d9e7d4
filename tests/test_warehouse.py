"""Building, filling and repairing whole warehouses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fxstar.plans import jobs
from fxstar.plans.build import warehouse_build
from fxstar.plans.repair import warehouse_repair
from fxstar.schemas import DIM_PRODUCT, FACT_COLUMNS, FACT_SALES, RATE_PAYLOADS
from fxstar.sources.feeds import read_table

NOON = dt.datetime(2024, 1, 2, 12)


# Responses made up for the tests.
def payload(i, body, at=NOON, endpoint="latest"):
    return (i, endpoint, "https://rates.test", 200, None, body, at)


NESTED = payload(9, '{"data": {"rates": {"VLX": "2"}}}', endpoint="crypto")


def test_build_takes_the_rate_fetched_last(spark, scratch):
    rows = [payload(1, '{"rates": {"ARS": 800, "EUR": 0.5, "EUR": 0.8}}'),
            payload(2, '{"rates": {"ARS": 900}}'), payload(2, '{"rates": {"ARS": 900}}'),
            payload(3, '{"rates": {"EUR": 0.4}}', NOON + dt.timedelta(days=1)), NESTED]
    built = warehouse_build(spark.createDataFrame(rows, RATE_PAYLOADS), scratch, NOON, database="fxstar_latest")
    got = {(r.product_id, r.date.day): (float(r.price_usd), float(r.fx_rate), r.valid_to and r.valid_to.day) for r in built.collect()}
    assert got == {("CURR_ARS", 2): (0.0011, 900.0, None), ("CURR_EUR", 2): (1.25, 900.0, 2), ("CURR_EUR", 3): (2.5, 1.0, None)}
    assert spark.table("fxstar_latest.fact_sales").count() == 3
    assert spark.table("fxstar_latest.staging_extras").count() == 1


def test_build_quarantines_codes_that_do_not_fit(spark, scratch):
    body = '{"rates": {"ARS": 800, "%s": 2}}' % ("X" * 60)
    built = warehouse_build(spark.createDataFrame([payload(1, body), NESTED], RATE_PAYLOADS), scratch, NOON)
    assert [r.product_id for r in built.collect()] == ["CURR_ARS"]
    assert spark.read.parquet(f"{scratch}/quarantine/staging_consolidated").select("rule").first()[0] == "product_id_length"


def test_warehouse_tables_hold_the_given_rows(spark, sf001):
    report = {(r.table_name, r.column_name): r for r in jobs.warehouse_tables(spark, sf001).collect()}
    facts, dim = read_table(spark, sf001, "price_facts"), read_table(spark, sf001, "product_versions")
    assert report["fact_sales", "sale_id"].n_rows == facts.count()
    assert report["fact_sales", "volume"].n_values == facts.filter("volume IS NOT NULL").count()
    assert report["dim_product", "name"].n_values == dim.filter("name IS NOT NULL").count()
    assert report["staging_products", "loaded_at"].n_values > 0
    stored = spark.table("fxstar_wh.fact_sales").select(*FACT_COLUMNS)
    assert stored.exceptAll(facts).isEmpty() and facts.exceptAll(stored).isEmpty()
    kept = spark.table("fxstar_wh.dim_product")
    assert kept.exceptAll(dim).isEmpty() and dim.exceptAll(kept).isEmpty()
