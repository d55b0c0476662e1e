"""Relational building blocks the facts and queries are composed from."""

from examlens.operators.relational import (
    dealt_by,
    distinct_rows,
    last_value,
    mark_unique,
    order_key,
    replace_keys,
    time_window,
)
from examlens.operators.ranking import grouped_median, min_rank, top_k

__all__ = [
    "dealt_by",
    "distinct_rows",
    "grouped_median",
    "last_value",
    "mark_unique",
    "min_rank",
    "order_key",
    "replace_keys",
    "time_window",
    "top_k",
]
