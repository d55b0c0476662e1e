"""Every query with stated SQL gives the same rows as DuckDB running that SQL over the same tables."""

from importlib import resources

import pytest

from examlens import jobs
from tests.oracle import assert_same, duckdb_frame, oracle_sql

NAMES = sorted(
    e.name[:-4] for e in resources.files("examlens.plans.sql").iterdir() if e.name.endswith(".sql")
)


@pytest.mark.parametrize("name", NAMES)
def test_matches_stated_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duckdb_frame(sf001, oracle_sql(name)))
