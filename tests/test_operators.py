"""Building blocks against brute-force versions on small made-up rows."""

import random

from pyspark.sql import functions as F

from examlens.functions import ceil_hour, elapsed_whole_seconds, floor_hour, safe_percent
from examlens.operators import min_rank, replace_keys, top_k
from examlens.plans.runs import top_n_per_group
from tests.edge_rows import t


def test_min_rank_matches_sql_rank_with_a_hot_value(spark):
    rng = random.Random(7)
    # A third of the rows share one value; some values are null.
    values = [0.5] * 300 + [rng.choice([None, 0.1, 0.2, 0.9, rng.random()]) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r["id"]: (r["r"], r["n"]) for r in min_rank(df, "v", "r", total_col="n", partitions=5).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i][0] is None
        else:
            assert got[i] == (1 + sum(1 for w in present if w < v), len(present))


def test_top_k_and_top_n_per_group(spark):
    df = spark.createDataFrame([(i % 3, i, float(i % 7)) for i in range(50)], "g long, id long, v double")
    top = [(r["rank_no"], r["id"]) for r in top_k(df, [F.desc("v"), F.asc("id")], 4).collect()]
    brute = sorted(((-(i % 7), i) for i in range(50)))[:4]
    assert top == [(n + 1, i) for n, (_, i) in enumerate(brute)]
    per = {(r["g"], r["k"]): r["id"] for r in top_n_per_group(df, "g", "id", 3, "k", salt_buckets=4).collect()}
    for g in range(3):
        ids = sorted((i for i in range(50) if i % 3 == g), reverse=True)[:3]
        assert [per[(g, k)] for k in (1, 2, 3)] == ids


def test_replace_keys_is_null_safe(spark):
    cur = spark.createDataFrame([(1, None, "old"), (2, 5, "keep")], "a long, b long, v string")
    upd = spark.createDataFrame([(1, None, "new")], "a long, b long, v string")
    got = sorted((r["a"], r["b"], r["v"]) for r in replace_keys(cur, upd, ["a", "b"]).collect())
    assert got == [(1, None, "new"), (2, 5, "keep")]


def test_time_expressions(spark):
    df = spark.createDataFrame([(t("10:00:00.9"), t("10:00:01.1")), (t("10:00:00.1"), t("10:00:00.9"))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_whole_seconds("a", "b")).collect()] == [1.0, 0.0]
    hours = df.select(floor_hour("a").alias("f"), ceil_hour("a").alias("c")).first()
    assert (hours["f"], hours["c"]) == (t("10:00:00"), t("11:00:00"))
    on_hour = spark.createDataFrame([(t("10:00:00"),)], "a timestamp_ntz").select(ceil_hour("a")).first()[0]
    assert on_hour == t("10:00:00")


def test_safe_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (1, 8), (0, 0)], "n long, d long")
    assert [r[0] for r in df.select(safe_percent("n", "d")).collect()] == [14.38, 33.33, 66.67, 12.5, None]


def test_hour_stamp_round_trip(spark):
    from examlens.functions import hour_stamp, parse_hour_stamp

    df = spark.createDataFrame([(t("10:45:12"),)], "a timestamp_ntz")
    row = df.select(hour_stamp("a").alias("s")).select("s", parse_hour_stamp("s").alias("p")).first()
    assert (row["s"], row["p"]) == ("2024:06:01 10", t("10:00:00"))


def test_command_line_lists_jobs(capsys):
    from examlens import __main__ as cli

    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "test_funnel_fact" in names and "stream_interaction_fact" in names


def test_safe_percent_matches_exact_fractions(spark):
    from fractions import Fraction

    from hypothesis import given, settings
    from hypothesis import strategies as st

    cases = []

    @settings(max_examples=200, deadline=None)
    @given(st.integers(min_value=0, max_value=10**9), st.integers(min_value=1, max_value=10**9))
    def collect(n, d):
        cases.append((min(n, d), d))

    collect()
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r[0] for r in df.select(safe_percent("n", "d")).collect()]
    for (n, d), value in zip(cases, got):
        exact = Fraction(100 * n, d)
        hundredths = (exact * 100 + Fraction(1, 2)).__floor__()
        assert value == hundredths / 100
