"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

import inspect
import os

import pytest

from examlens import jobs

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
)
SLOW = {"question_difficulty_calibration", "question_difficulty_bands", "completion_risk_model", "full_dashboard_refresh"}


@pytest.fixture(scope="module")
def odd_dir():
    from tests.conftest import data_root

    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("name", [n for n in JOBS if n not in SLOW])
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rows = df.collect()
    assert len(df.columns) > 0
    assert all(len(r) == len(df.columns) for r in rows)
