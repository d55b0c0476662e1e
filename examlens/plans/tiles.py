"""A stored cube behind the dashboard's headline tiles.

It has one row per start date, test title, outcome and block of student ids.
Attempts and times can be added up over any dates. Students can't, as one may
come back on another day, so each row keeps a bitmap of its students; the union
of bitmaps counts them exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions import micros_between
from examlens.plans.facts import mean_seconds
from examlens.sources.store import FactStore

CUBE = "tile_cube"
SUMS = ["attempts", "scored", "score_sum", "timed", "micros"]


def tile_cube(summaries: DataFrame, tests: DataFrame) -> DataFrame:
    """The cube of all test summaries, titled by ``tests``."""
    status = F.col("completion_status")
    outcome = F.when(status == "completed", "completed").when(status.isNotNull(), "incomplete")
    span = micros_between("test_start_time", "test_submit_time")
    rows = summaries.join(tests.select("test_id", "title"), "test_id", "left").select(
        F.to_date("test_start_time").alias("start_date"),
        "title",
        outcome.alias("outcome"),
        F.bitmap_bucket_number("student_id").alias("id_block"),
        F.bitmap_bit_position("student_id").alias("bit"),
        "score",
        span.alias("span"),
    )
    return rows.groupBy("start_date", "title", "outcome", "id_block").agg(
        F.count("*").alias("attempts"),
        F.count("score").alias("scored"),
        F.sum("score").alias("score_sum"),
        F.count("span").alias("timed"),
        F.sum("span").alias("micros"),
        F.bitmap_construct_agg("bit").alias("students"),
    )


def tiles(cube: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """The tiles of all attempts begun between two dates, both included: one row
    per title and outcome, and totals over all titles, all outcomes, and both.
    With a bound, attempts without a start time are left out."""
    if date_from is not None:
        cube = cube.where(F.col("start_date") >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        cube = cube.where(F.col("start_date") <= F.lit(str(date_to)).cast("date"))
    own = ["title", "outcome", "id_block"]
    sets = [[F.col(name) for name in own if name not in left_out] for left_out in ([], ["title"], ["outcome"], own[:2])]
    totals = [F.grouping("title").alias("all_titles"), F.grouping("outcome").alias("all_outcomes")]
    blocks = cube.groupingSets(sets, *own).agg(
        *totals, *[F.sum(name).alias(name) for name in SUMS], F.bitmap_count(F.bitmap_or_agg("students")).alias("students")
    )
    found = blocks.groupBy("all_titles", "title", "all_outcomes", "outcome").agg(
        *[F.sum(name).alias(name) for name in [*SUMS, "students"]]
    )
    return found.select(
        F.col("all_titles").cast("boolean").alias("all_titles"),
        "title",
        F.col("all_outcomes").cast("boolean").alias("all_outcomes"),
        "outcome",
        "attempts",
        "students",
        F.try_divide("score_sum", "scored").alias("avg_score"),
        mean_seconds("micros", "timed").alias("avg_seconds_to_submit"),
    )


def stored_tiles(store: FactStore, summaries: DataFrame, tests: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Stores the cube anew and answers the tiles of a date range from it."""
    store.overwrite(CUBE, tile_cube(summaries, tests))
    return tiles(store.read(CUBE), date_from, date_to)
