"""Properties of the dimension fold on random small histories, and plan shapes."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxstar import schemas
from fxstar.operators import backfill, scd2
from fxstar.plans import jobs

from test_scd2 import STAGED, python_replay

DAY0 = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 2, 1)

names = st.sampled_from(["n", "m", None])
cats = st.sampled_from(["c", "d", None])
prices = st.sampled_from(["1.0000", "1.0050", "1.0100", "1.0101", "1.0200", "2.0000"])
observation = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 6), names, cats, prices,
                        st.integers(0, 3))
start_version = st.tuples(st.sampled_from(["A", "B", "C"]), names, cats, prices,
                          st.sampled_from([1, 1, 0, None]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(start_version, max_size=5), st.lists(observation, min_size=1, max_size=25))
def test_fold_equals_plain_replay(spark, starts, observations):
    dim_rows = [(k, p, n, c, Decimal(pr), dt.date(2023, 1, 1), None, flag, TS, TS)
                for k, (p, n, c, pr, flag) in enumerate(starts, start=1)]
    dim = spark.createDataFrame(dim_rows, schemas.DIM_PRODUCT)
    staged_rows = [(p, n, c, Decimal(pr), DAY0 + dt.timedelta(days=d),
                    dt.datetime(2024, 1, 1 + d, h)) for p, d, n, c, pr, h in observations]
    staged = spark.createDataFrame(staged_rows, STAGED)
    reps = scd2.representatives(staged, ("product_id", "date")).collect()
    closed, opened = python_replay(dim.collect(), reps)
    result = backfill.scd2_backfill(dim, staged, TS, start_after=len(dim_rows)).collect()
    got_opened = sorted(((r.product_id, r.name, r.category, r.base_price, r.valid_from, r.valid_to,
                          r.is_current) for r in result if r.product_key > len(dim_rows)), key=str)
    assert got_opened == opened
    got_closed = {r.product_key: r.valid_to for r in result
                  if r.product_key <= len(dim_rows) and r.is_current == 0 and r.updated_at == TS
                  and dim_rows[r.product_key - 1][7] == 1}
    assert got_closed == closed
    current = [r.product_id for r in result if r.is_current == 1 and r.product_key > len(dim_rows)]
    assert len(current) == len(set(current))


def test_backfill_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.scd2_backfill(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(jobs.scd2_backfill(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf01):
    consolidate = plan_of(jobs.consolidate(spark, sf01))
    assert "BroadcastHashJoin" in consolidate
    assert "EqualTo(quote_currency,ARS)" in consolidate
    for job in (jobs.consolidate, jobs.scd2_backfill, jobs.fact_backfill, jobs.payload_scan,
                jobs.price_stats, jobs.changed_versions):
        plan = plan_of(job(spark, sf01))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    day = plan_of(jobs.day_staged(jobs.read_feeds(spark, sf01),
                                  jobs.default_params(jobs.read_feeds(spark, sf01))))
    assert "EqualTo(date," in day
