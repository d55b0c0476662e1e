"""examlens: analytics for an online multiple-choice test platform on Spark.

The library turns raw answers, sessions and submissions into question-level,
student-level and funnel fact tables, computes the dashboard's completion,
accuracy, timing and session metrics over them, and keeps the stored facts
current through windowed loads, incremental refreshes, backfills and
streams. Everything is a function of DataFrames; callers own the session.
"""

__version__ = "0.1.0"
