"""The stored answer history: every answer so far, filed by test and student.

A refresh looks up the few keys that changed there instead of reading the whole
answers table. The history is brought up to date from the table before each use
and remembers the highest answer id it holds: ids grow as answers arrive, so
only rows with a higher one are read, which the Parquet scan skips to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.session import checkpoint_root
from examlens.sources.store import FactStore

TABLE = "answers_history"


def catch_up(store: FactStore, answers: DataFrame) -> None:
    """Adds the answers that arrived since the last time."""
    version = store.log(TABLE).current()
    mark = version.marks.get("answer_id") if version else None
    new = answers if mark is None else answers.where(F.col("answer_id") > mark)
    last = new.agg(F.max("answer_id")).first()[0]
    if last is not None:
        new = new.where(F.col("answer_id") <= last)
        store.append(TABLE, new, marks={"answer_id": last}, copies_of=["answer_id"])


class AnswerHistory:
    """Looks up all answers of given tests or students in the history of ``store``."""

    def __init__(self, store: FactStore, answers: DataFrame):
        catch_up(store, answers)
        self.store = store

    def __call__(self, keys: DataFrame) -> DataFrame:
        """All answers with the ``test_id``, and the ``student_id`` if given, of
        a row in ``keys``."""
        checkpoint_root(self.store.spark)
        columns = [name for name in ("student_id", "test_id") if name in keys.columns]
        return self.store.rows_of(TABLE, keys.select(*columns).distinct().checkpoint())
