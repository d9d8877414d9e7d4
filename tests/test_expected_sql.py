"""Each table-level job against its expected-result SQL run by DuckDB on the same tables."""

import pytest

from fxstar.plans import jobs
from fxstar.plans.expected_sql import SQL_BY_QUERY

from helpers import assert_same, duck

JOBS = {name: getattr(jobs, name) for name in SQL_BY_QUERY}


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    assert_same(JOBS[name](spark, data_dir), con, SQL_BY_QUERY[name])
