"""Rewritten histories on hand-made rows."""

import datetime as dt
from decimal import Decimal

from fxstar.operators.facts import priced_days
from fxstar.schemas import DIM_PRODUCT, PRICE_QUOTES

NOON = dt.datetime(2024, 1, 1, 12)
DAY = lambda n: n and dt.date(2024, 1, n)


def version(key, name, category, price, start, end=None, product="a"):
    price = None if price is None else Decimal(price)
    return (key, product, name, category, price, DAY(start), DAY(end), int(end is None), NOON, NOON)


def test_days_meet_their_versions_in_one_shuffle(spark):
    dim = [version(1, "n", "old", "1", 1, 3), version(2, "n", "new", "2", 3, 5), version(3, "n", "gone", "2", 9, 8), version(4, "n", None, "3", 10),
           version(5, "n", "c", "1", 1, product="b")]
    days = spark.createDataFrame([("a", DAY(n), float(n)) for n in (2, 3, 7, 9, 12)] + [("c", DAY(1), 1.0)], "product_id string, date date, price_usd double")
    priced = priced_days(days, spark.createDataFrame(dim, DIM_PRODUCT))
    assert sorted((r.date, r.price_usd, r.fact_category) for r in priced.collect()) == [
        (DAY(2), 2.0, "old"), (DAY(3), 3.0, "new"), (DAY(12), 12.0, None)]
    assert priced._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0].count("Exchange") == 1
