"""Run-history jobs against brute-force versions."""

import datetime as dt

from examlens.plans import runs
from examlens.schemas import BASE_TABLES


def _log(spark, rows):
    return spark.createDataFrame(rows, BASE_TABLES["run_log"])


def test_uncovered_hours_match_brute_force(spark):
    d = dt.datetime
    rows = [
        (1, "p", "scheduled", d(2026, 9, 1, 0), d(2026, 9, 1, 1), "success"),
        (2, "p", "scheduled", d(2026, 9, 1, 1), d(2026, 9, 1, 4), "failed"),
        (3, "p", "backfill", d(2026, 9, 1, 2, 30), d(2026, 9, 1, 5), "success"),
        (4, "p", "scheduled", d(2026, 9, 1, 6), d(2026, 9, 1, 7, 15), "success"),
        (5, "q", "scheduled", d(2026, 9, 1, 3), d(2026, 9, 1, 4), None),
    ]
    as_of = d(2026, 9, 1, 7)
    got = sorted((r["pipeline_name"], r["hour_start"]) for r in runs.uncovered_run_hours(_log(spark, rows), as_of).collect())
    want = []
    for name in ["p", "q"]:
        mine = [r for r in rows if r[1] == name]
        lo = min(r[3] for r in mine).replace(minute=0, second=0)
        hi = min(max(r[4] for r in mine), as_of)
        if hi != hi.replace(minute=0, second=0, microsecond=0):
            hi = hi.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        h = lo
        while h < hi:
            if not any(r[5] == "success" and r[3] <= h and r[4] >= h + dt.timedelta(hours=1) for r in mine):
                want.append((name, h))
            h += dt.timedelta(hours=1)
    assert got == sorted(want)


def test_latest_runs_and_status(spark):
    d = dt.datetime(2026, 9, 1)
    rows = [(i, "p" if i % 2 else "q", "scheduled", d, d, "failed" if i > 6 else "success") for i in range(1, 11)]
    log = _log(spark, rows)
    latest = sorted((r["pipeline_name"], r["run_rank"], r["run_id"]) for r in runs.latest_runs_per_job(log, 3).collect())
    assert latest == [("p", 1, 9), ("p", 2, 7), ("p", 3, 5), ("q", 1, 10), ("q", 2, 8), ("q", 3, 6)]
    status = {r["pipeline_name"]: (r["last_run_id"], r["runs_total"], r["runs_failed"])
              for r in runs.current_run_status(log).collect()}
    assert status == {"p": (9, 5, 2), "q": (10, 5, 2)}
    assert sorted(r["pipeline_name"] for r in runs.consecutive_failure_alerts(log, 2).collect()) == ["p", "q"]
    assert runs.consecutive_failure_alerts(log, 3).count() == 0
    meta = {r["pipeline_name"]: r["status"] for r in runs.latest_run_metadata(log).collect()}
    assert meta == {"p": "failed", "q": "failed"}


def test_alerts_are_delivered_to_the_channel(spark, scratch):
    d = dt.datetime(2026, 9, 1)
    log = _log(spark, [(1, "p", "scheduled", d, d, "failed"), (2, "p", "scheduled", d, d, "failed")])
    delivered = runs.deliver_alerts(runs.consecutive_failure_alerts(log), f"{scratch}/alerts")
    stored = spark.read.parquet(f"{scratch}/alerts").collect()
    assert delivered == 1 and [(r["pipeline_name"], r["failed_runs"]) for r in stored] == [("p", 2)]


def test_metadata_upsert_is_repeatable(spark, scratch):
    from examlens.sources.store import FactStore

    d = dt.datetime(2026, 9, 1)
    log = _log(spark, [(1, "p", "scheduled", d, d.replace(hour=1), "success"),
                       (2, "p", "scheduled", d, d.replace(hour=2), None),
                       (3, "q", "backfill", d, d.replace(hour=3), "failed")])
    store = FactStore(spark, f"{scratch}/store")
    store.upsert_metadata(runs.latest_run_metadata(log))
    first = sorted(tuple(r) for r in store.read("run_metadata").collect())
    store.upsert_metadata(runs.latest_run_metadata(log))
    assert sorted(tuple(r) for r in store.read("run_metadata").collect()) == first
    assert first == [("p", d.replace(hour=2), None), ("q", d.replace(hour=3), "failed")]
