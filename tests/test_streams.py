"""Streams: restart from the checkpoint, late files and re-delivered copies."""

import datetime as dt

import pytest
from examlens.plans import dashboard, facts
from examlens.sources.store import FactStore
from examlens.streaming import overview, volume
from tests.edge_rows import edge_tables
from tests.oracle import  oracle_sql, rows


def _write_batch(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def _same(a, b):
    cols = list(a.columns)
    return rows(a.toPandas(), cols) == rows(b.select(*cols).toPandas(), cols)


@pytest.mark.parametrize("order", [
    ("answers", "submissions", "sessions", "questions", "tests"),
    ("questions", "tests", "answers", "sessions", "submissions"),
])
def test_overview_does_not_depend_on_the_order_of_arrival(spark, scratch, order):
    tb = edge_tables(spark)
    store = FactStore(spark, f"{scratch}/store", buckets=4)

    def run():
        return overview.stream_test_overview(spark, f"{scratch}/landed", store, f"{scratch}/checkpoint", 1)

    for n, table in enumerate(order):
        _write_batch(tb[table], f"{scratch}/landed/table={table}/0")
        if n == 2:
            run()
    f2 = facts.test_summary_fact(tb["answers"], tb["questions"], tb["sessions"], tb["submissions"])
    f3 = facts.test_funnel_fact(tb["tests"], tb["questions"], tb["sessions"], tb["answers"], tb["submissions"])
    want = dashboard.test_overview(tb["tests"], f2, f3, facts.submission_funnel(tb["submissions"], tb["sessions"]))
    assert _same(run(), want)
    assert _same(run(), want)


def test_hourly_volume_counts_late_rows_once(spark, scratch):
    tb = edge_tables(spark)
    answers = tb["answers"]
    src = f"{scratch}/src"
    _write_batch(answers.where("answer_id <= 6"), f"{src}/b1")
    ckpt, target = f"{scratch}/ckpt", f"{scratch}/volume"
    volume.stream_hourly_answer_volume(spark, f"{src}/b*", target, ckpt)
    _write_batch(answers.where("answer_id >= 3"), f"{src}/b2")
    got = {r["hour_start"]: (r["answers"], r["students"], r["tests"])
           for r in volume.stream_hourly_answer_volume(spark, f"{src}/b*", target, ckpt).collect()}
    want = {}
    for r in {row["answer_id"]: row for row in answers.collect()}.values():
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        want.setdefault(h, []).append(r)
    expected = {h: (len(rs), len({r["student_id"] for r in rs} - {None}), len({r["test_id"] for r in rs} - {None}))
                for h, rs in want.items()}
    assert got == expected
    assert all(isinstance(h, dt.datetime) for h in got)


def test_answers_that_wait_rebuild_no_summary(spark, scratch, monkeypatch):
    _write_batch(edge_tables(spark)["answers"], f"{scratch}/landed/table=answers/0")
    rebuilt = []
    monkeypatch.setattr(overview, "rebuild_summaries", lambda *given: rebuilt.append(given))
    store = FactStore(spark, f"{scratch}/store", buckets=4)
    overview.stream_test_overview(spark, f"{scratch}/landed", store, f"{scratch}/checkpoint")
    assert not rebuilt
