"""Dimension merge semantics on small hand-built rows, and the one-job backfill
against a plain day-by-day replay of the merge rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxstar import schemas
from fxstar.operators import backfill, facts, scd2
from fxstar.plans import jobs
from fxstar.plans.params import default_params
from fxstar.sources.feeds import read_feeds, read_table

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
TS0 = dt.datetime(2024, 1, 1, 0, 0)
TS = dt.datetime(2024, 1, 3, 0, 0)
STAGED = "product_id string, name string, category string, price_usd decimal(18,4), date date, landed_at timestamp_ntz"


def dim_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.DIM_PRODUCT)


def base_dim(spark):
    return dim_rows(spark, [(k, p, "n", "c", Decimal("1.0000"), D1, None, 1, TS0, TS0)
                            for k, p in enumerate("ABCDEFG", start=1)])


def staged(spark, rows, day=D2):
    return spark.createDataFrame(
        [(p, n, c, Decimal(str(price)), day, dt.datetime(2024, 1, 2, 12, 0)) for p, n, c, price in rows],
        STAGED)


FIXTURE_STAGE = [("A", "n", "c", "1.0000"), ("B", "n", "c", "1.0100"), ("C", "n", "c", "1.0101"),
                 ("D", "n2", "c", "1.0000"), ("E", "n", "c2", "1.0000"), ("G", None, "c", "1.0000"),
                 ("H", "n", "c", "2.0000")]


def test_changes_name_the_attributes_that_differ(spark):
    dim, d3 = base_dim(spark), dt.date(2024, 1, 3)
    days = staged(spark, FIXTURE_STAGE).unionByName(staged(spark, [("D", "n3", "c9", "1.0100"), ("E", "n", "c2", "1.0000")], d3))
    after = backfill.scd2_backfill(dim, days, TS)
    found = {(r.product_id, r.change_date): r[2:] for r in backfill.dimension_changes(dim, after, days).collect()}
    one = Decimal("1.0000")
    assert found == {("C", D2): (False, False, True, "n", "n", "c", "c", one, Decimal("1.0101")),
                     ("D", D2): (True, False, False, "n", "n2", "c", "c", one, one),
                     ("E", D2): (False, True, False, "n", "n", "c", "c2", one, one),
                     ("D", d3): (True, True, False, "n2", "n3", "c", "c9", one, Decimal("1.0100"))}


def test_only_given_versions_are_compared_with_the_dimension(spark):
    dim = base_dim(spark)
    reps = backfill.daily_representatives(staged(spark, FIXTURE_STAGE))
    after = backfill.backfilled_from(dim, reps, TS).checkpoint()
    plan = backfill.changes_from(dim, after, reps)._jdf.queryExecution().optimizedPlan().toString()
    compared = plan[plan.index("vcol"):]
    assert "> 7" in compared  # the largest given key


def test_changed_rows_of_tables_name_a_change(spark, odd):
    changes = jobs.dimension_changes(spark, odd).cache()
    assert changes.count() == changes.select("product_id", "change_date").distinct().count() > 0
    assert changes.where("not (name_changed or category_changed or price_changed)").isEmpty()


def test_merge_closes_changed_and_opens_new(spark):
    merged = scd2.scd2_merge(base_dim(spark), staged(spark, FIXTURE_STAGE), D2, TS).collect()
    by_key = {r.product_key: r for r in merged}
    assert len(merged) == 11
    for k in (1, 2, 6, 7):
        assert by_key[k].is_current == 1 and by_key[k].valid_to is None
    for k in (3, 4, 5):
        assert by_key[k].is_current == 0 and by_key[k].valid_to == D1 and by_key[k].updated_at == TS
    opened = {r.product_id: r for r in merged if r.product_key > 7}
    assert set(opened) == {"C", "D", "E", "H"}
    assert sorted(r.product_key for r in opened.values()) == [8, 9, 10, 11]
    assert opened["C"].base_price == Decimal("1.0101")
    assert all(r.valid_from == D2 and r.created_at == TS and r.is_current == 1
               for r in opened.values())


def test_fact_load_ties_each_row_to_the_version_after_merge(spark):
    stage = staged(spark, FIXTURE_STAGE).withColumns({
        "fx_rate": F.lit(Decimal("1.000000")).cast("decimal(18,6)"),
        "price_local": F.lit(None).cast("decimal(18,2)"), "volume": F.lit(None).cast("decimal(18,2)"),
        "local_currency": F.lit("ARS"), "rating": F.lit(None).cast("string"),
        "pipeline_version": F.lit("1.0")})
    merged = scd2.scd2_merge(base_dim(spark), stage, D2, TS)
    new = facts.fact_load(stage, merged, TS, start_after=100).collect()
    keys = {r.product_key for r in new}
    current = {r.product_id: r.product_key for r in merged.collect() if r.is_current == 1}
    assert len(new) == 7 and keys == {current[p] for p, *_ in FIXTURE_STAGE}
    assert sorted(r.sale_id for r in new) == list(range(101, 108))
    assert {r.date_key for r in new} == {20240102}


def test_repeated_merge_changes_nothing_in_the_dimension(spark):
    once = scd2.scd2_merge(base_dim(spark), staged(spark, FIXTURE_STAGE), D2, TS)
    once = spark.createDataFrame(once.collect(), schemas.DIM_PRODUCT)
    twice = scd2.scd2_merge(once, staged(spark, FIXTURE_STAGE), D2, TS)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_same_day_change_leaves_valid_to_before_valid_from(spark):
    once = scd2.scd2_merge(base_dim(spark), staged(spark, FIXTURE_STAGE), D2, TS)
    once = spark.createDataFrame(once.collect(), schemas.DIM_PRODUCT)
    again = scd2.scd2_merge(once, staged(spark, [("C", "n", "c", "3.0000")]), D2, TS).collect()
    key8 = [r for r in again if r.product_key == 8][0]
    assert key8.valid_from == D2 and key8.valid_to == D1 and key8.is_current == 0


def test_representative_is_latest_landing_then_larger_price(spark):
    rows = [("A", "x", "c", Decimal("1"), D2, dt.datetime(2024, 1, 2, 9)),
            ("A", "y", "c", Decimal("5"), D2, dt.datetime(2024, 1, 2, 10)),
            ("A", "z", "c", Decimal("7"), D2, dt.datetime(2024, 1, 2, 10)),
            ("A", "w", "c", Decimal("9"), D2, None)]
    reps = scd2.representatives(spark.createDataFrame(rows, STAGED)).collect()
    assert [(r.name, r.price_usd) for r in reps] == [("z", Decimal("7.0000"))]


def test_changed_versions_and_versions_to_open(spark):
    stage = staged(spark, FIXTURE_STAGE)
    changed = {r.product_id: r for r in scd2.changed_versions(base_dim(spark), stage).collect()}
    assert set(changed) == {"C", "D", "E"}
    assert changed["C"].price_changed and not changed["C"].name_changed
    assert changed["D"].name_changed and changed["E"].category_changed
    opening = {r.product_id: r.reason for r in scd2.versions_to_open(base_dim(spark), stage).collect()}
    assert opening == {"C": "changed", "D": "changed", "E": "changed", "H": "new"}


def test_distinct_merge_collapses_identical_rows_and_fails_on_two_tuples(spark):
    twice_h = staged(spark, [("H", "n", "c", "2.0000"), ("H", "n", "c", "2.0000")])
    merged = scd2.scd2_merge_distinct(base_dim(spark), twice_h, D2, TS).collect()
    assert [r.product_id for r in merged if r.product_key > 7] == ["H"]
    two = staged(spark, [("H", "n", "c", "2.0000"), ("H", "n", "c", "3.0000")])
    with pytest.raises(scd2.MultipleCurrentVersions):
        scd2.scd2_merge_distinct(base_dim(spark), two, D2, TS)
    null_name = staged(spark, [("G", None, "c", "1.0000")])
    with pytest.raises(scd2.MultipleCurrentVersions):
        scd2.scd2_merge_distinct(base_dim(spark), null_name, D2, TS)


def test_distinct_merge_fails_on_a_product_it_does_not_touch(spark):
    dim = base_dim(spark)
    twin = dim.filter("product_key = 1").withColumn("product_key", dim["product_key"] + 100)
    with pytest.raises(scd2.MultipleCurrentVersions):
        scd2.scd2_merge_distinct(dim.unionByName(twin), staged(spark, [("H", "n", "c", "2.0000")]), D2, TS)


def test_backfill_accumulates_small_moves(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = [("S", "n", "c", Decimal(p), d, dt.datetime(2024, 1, 4)) for p, d in
            zip(("1.000", "1.006", "1.012"), days)]
    empty = dim_rows(spark, [])
    result = backfill.scd2_backfill(empty, spark.createDataFrame(rows, STAGED), TS).collect()
    assert sorted((r.valid_from, r.valid_to, r.is_current) for r in result) == [
        (days[0], days[1], 0), (days[2], None, 1)]


def _differs(v, r):
    return any(x is not None and y is not None and x != y for x, y in
               ((v["name"], r["name"]), (v["category"], r["category"]))) or (
        v["price"] is not None and r["price"] is not None and abs(v["price"] - r["price"]) > Decimal("0.01"))


def python_replay(dim_rows_, reps):
    """Apply the merge rule date by date in plain Python; returns the set of
    (product_id, name, category, price, valid_from, valid_to, is_current) plus
    the closures of the initial rows by key."""
    current = {}
    for r in dim_rows_:
        if r.is_current == 1:
            current.setdefault(r.product_id, []).append(
                {"key": r.product_key, "name": r.name, "category": r.category,
                 "price": r.base_price, "from": r.valid_from, "to": r.valid_to})
    closed, opened = {}, []
    for day in sorted({r.date for r in reps}):
        for r in (x for x in reps if x.date == day):
            rep = {"name": r.name, "category": r.category, "price": r.price_usd}
            versions = current.get(r.product_id, [])
            keep = []
            for v in versions:
                if _differs(v, rep):
                    v["to"] = day - dt.timedelta(days=1)
                    if v["key"] is not None:
                        closed[v["key"]] = v["to"]
                    else:
                        opened.append((r.product_id, v["name"], v["category"], v["price"], v["from"],
                                       v["to"], 0))
                else:
                    keep.append(v)
            if not keep:
                keep = [{"key": None, "from": day, "to": None, **rep}]
            current[r.product_id] = keep
    for pid, versions in current.items():
        for v in versions:
            if v["key"] is None:
                opened.append((pid, v["name"], v["category"], v["price"], v["from"], None, 1))
    return closed, sorted(opened, key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_equals_day_by_day_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feeds = read_feeds(spark, data_dir)
    p = default_params(feeds)
    dim = read_table(spark, data_dir, "product_versions")
    staged_all = backfill.staged_history(feeds.products, feeds.fx, feeds.extras, p.currency,
                                         p.run_ts).checkpoint(eager=True)
    reps = scd2.representatives(staged_all, ("product_id", "date")).collect()
    dim_list = dim.collect()
    closed, opened = python_replay(dim_list, reps)
    result = backfill.scd2_backfill(dim, staged_all, p.run_ts).collect()
    max_in = max(r.product_key for r in dim_list)
    got_opened = sorted(((r.product_id, r.name, r.category, r.base_price, r.valid_from, r.valid_to,
                          r.is_current) for r in result if r.product_key > max_in), key=str)
    assert got_opened == opened
    got_closed = {r.product_key: r.valid_to for r in result
                  if r.product_key <= max_in and r.updated_at == p.run_ts and r.is_current == 0}
    assert got_closed == closed
    assert len({r.product_key for r in result}) == len(result)
    assert len(result) == len(dim_list) + len(opened)


def test_history_staging_equals_each_days_staging(spark, sf001):
    feeds = read_feeds(spark, sf001)
    p = default_params(feeds)
    staged_all = backfill.staged_history(feeds.products, feeds.fx, feeds.extras, p.currency, p.run_ts)
    cols = ["product_id", "name", "price_usd", "fx_rate", "price_local", "category", "rating",
            "volume", "date", "landed_at"]
    days = sorted(r.date for r in feeds.products.select("date").distinct().collect() if r.date)
    for day in (days[0], days[len(days) // 2], days[-1]):
        from fxstar.plans.params import RunParams
        one = jobs.day_staged(feeds, RunParams(day, p.run_ts)).select(*cols).collect()
        many = staged_all.filter(F.col("date") == day).select(*cols).collect()
        assert sorted(map(str, one)) == sorted(map(str, many))


def test_fact_backfill_ties_each_row_to_the_version_valid_that_day(spark, sf001):
    feeds = read_feeds(spark, sf001)
    p = default_params(feeds)
    dim = read_table(spark, sf001, "product_versions")
    staged_all = backfill.staged_history(feeds.products, feeds.fx, feeds.extras, p.currency,
                                         p.run_ts).checkpoint(eager=True)
    bf = backfill.scd2_backfill(dim, staged_all, p.run_ts).checkpoint(eager=True)
    new = facts.fact_backfill(staged_all, bf, p.run_ts, 1000000).collect()
    versions = bf.collect()
    expected = 0
    for r in staged_all.collect():
        expected += sum(1 for v in versions if v.product_id == r.product_id and v.valid_from <= r.date
                        and (v.valid_to is None or r.date <= v.valid_to))
    assert len(new) == expected
    assert sorted(r.sale_id for r in new) == list(range(1000001, 1000001 + expected))
