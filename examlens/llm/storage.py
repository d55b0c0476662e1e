"""Writing intermediate tables and dropping documents, at any table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.session import checkpoint_root, scratch_folder

# Eight bytes each: at most about 100 MB as a hash table on an executor.
MOST_BROADCAST_IDS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a
    lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_compressed(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, as zstd Parquet: about half the space for wide rows,
    and later readers take only the columns they need."""
    path = scratch_folder(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matched(docs: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    listed = stored(ids.select(F.col(key).alias("_listed_id")).where("_listed_id is not null").distinct())
    if listed.count() <= MOST_BROADCAST_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, docs[key] == listed["_listed_id"], how)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``.

    The ids are counted first: a short list goes to every executor and the
    texts stay where they are; a longer one is joined by a shuffle. Rows
    without an id never match.
    """
    return _matched(docs, ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` isn't in ``ids``; rows without one
    stay."""
    return _matched(docs, ids, "left_anti", key)
