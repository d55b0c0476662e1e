"""Column expressions shared by the facts, queries and dashboard metrics.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from examlens.functions.expressions import (
    epoch,
    ceil_hour,
    elapsed_seconds,
    elapsed_whole_seconds,
    floor_hour,
    hour_stamp,
    is_exact,
    micros_between,
    ntz,
    parse_hour_stamp,
    safe_percent,
    truncate_second,
)

__all__ = [
    "epoch",
    "ceil_hour",
    "elapsed_seconds",
    "elapsed_whole_seconds",
    "floor_hour",
    "hour_stamp",
    "is_exact",
    "micros_between",
    "ntz",
    "parse_hour_stamp",
    "safe_percent",
    "truncate_second",
]
