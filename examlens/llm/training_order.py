"""Token ids on disk in the order in which training reads them.

Documents are joined into sequences of one length. A keyed Feistel permutation
gives every sequence a slot in the global order, without a sort key to store:
anybody with the key can compute where a sequence went. Each shard file holds a
range of slots, one record of fixed size after another, so a reader can start
at any step with a single seek.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.packing import END_OF_DOCUMENT
from examlens.llm.storage import stored_compressed
from examlens.llm.tokens import encode

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384  # 32 MB
ROUNDS = 4
WRITE_PASSES = 2
RECORD_END = "\n"  # one byte after each record, from the text writer


def record_bytes(tokens: int = SEQUENCE_TOKENS) -> int:
    """The stride of a shard: 16-bit ids and the record's last byte."""
    return 2 * tokens + len(RECORD_END)


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A hash of 64-bit integers (the finaliser of SplitMix64)."""
    values = values + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size`` - 1.

    The Feistel network permutes the next larger square power of two; values
    that leave the range go through it again until they are back inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    slots = places.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, key * ROUNDS + turn + 1) & low)
        slots[outside] = left << half | right
        outside = slots >= size
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents, each ended by id 0, joined and cut every ``tokens`` ids.

    Columns: ``part`` and ``place`` (the input partition and the place there),
    ``doc_ids`` (whose ids are inside), ``n_tokens`` and ``ids`` (16-bit little
    endian). Only the last sequence of a partition is shorter and is filled up
    with id 0.
    """
    names = ["part", "place", "doc_ids", "n_tokens", "ids"]
    size = 2 * tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, rest, inside = TaskContext.get().partitionId(), 0, b"", []
        id_type = pa.int64()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.list_(id_type), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            id_type = batch.column(0).type
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(encode(text.as_py() or "", vocabulary) + END_OF_DOCUMENT, "<u4")
                rest += ids.astype("<u2").tobytes()
                inside.append(doc_id)
                whole = len(rest) // size
                for at in range(whole):
                    rows.append((part, place, inside, tokens, rest[at * size : (at + 1) * size]))
                    inside, place = [doc_id], place + 1
                if whole:
                    rest = rest[whole * size :]
                    inside = [doc_id] if rest else []
                if len(rows) >= 1024:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
        if rest:
            yield batch_of([(part, place, inside, len(rest) // 2, rest.ljust(size, b"\0"))])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part long, place long, doc_ids array<{id_type}>, n_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def in_training_order(sequences: DataFrame, key: int = 0, shard: int = SHARD_SEQUENCES) -> DataFrame:
    """``sequences`` with their global ``slot`` and the ``shard`` it lies in.

    The sequences are counted by partition, one number each, which numbers them
    without gaps.
    """
    spark = sequences.sparkSession
    counts = sorted(tuple(row) for row in sequences.groupBy("part").count().collect())
    firsts, total = [], 0
    for part, count in counts:
        firsts.append((part, total))
        total += count

    @F.pandas_udf("long")
    def slot(places: pd.Series) -> pd.Series:
        return pd.Series(permuted(places.to_numpy(), total, key))

    firsts = F.broadcast(spark.createDataFrame(firsts, "part long, first long"))  # a row per partition
    numbered = sequences.join(firsts, "part").withColumn("slot", slot(F.col("first") + F.col("place")))
    return numbered.withColumn("shard", F.floor(F.col("slot") / shard)).drop("first")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, the files of a job's shuffles are deleted as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_shards(ordered: DataFrame, path: str, passes: int = WRITE_PASSES) -> None:
    """Writes the ids to ``path``, one file per shard in the order of the
    slots, through Spark's own committed writer: a task that runs again leaves
    no part of a file.

    Each pass shuffles and writes the next range of shards, so that only a part
    of all ids lies in shuffle files at any time.
    """
    shards = 1 + (ordered.agg(F.max("shard")).first()[0] or 0)
    step = -(-shards // passes)
    with _shuffles_freed(ordered.sparkSession):
        for first in range(0, shards, step):
            some = ordered.where(F.col("shard").between(first, first + step - 1)).select("slot", "shard", "ids")
            # Numbered by shard, so each file's name tells which one it holds.
            dealt = some.repartitionById(shards, F.col("shard").cast("int"))
            records = dealt.sortWithinPartitions("slot").select(F.col("ids").cast("string"))
            records.write.mode("append" if first else "error").option("lineSep", RECORD_END).text(path)


def read_slots(spark: SparkSession, path: str, first: int, tokens: int = SEQUENCE_TOKENS, shard: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot`` and ``ids`` from slot ``first`` on, to resume training there;
    earlier shards aren't opened."""
    stride = record_bytes(tokens)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = content.as_buffer()
                start = max(0, first - number * shard)
                slots = range(start, data.size // stride)
                ids = [data.slice(at * stride, 2 * tokens).to_pybytes() for at in slots]
                yield pa.RecordBatch.from_arrays([pa.array([number * shard + s for s in slots], pa.int64()), pa.array(ids, pa.binary())], ["slot", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("long")
    files = files.select(number.alias("shard"), "content").where(F.col("shard") >= first // shard)
    return files.mapInArrow(records, "slot long, ids binary")


def materialised(docs: DataFrame, vocabulary: str, path: str, key: int = 0) -> DataFrame:
    """Writes all documents as shards to ``path`` and returns the index: where
    each sequence went, and which documents are in it."""
    ordered = in_training_order(stored_compressed(token_sequences(docs, vocabulary)), key)
    write_shards(ordered, path)
    offset = (F.col("slot") % SHARD_SEQUENCES) * record_bytes()
    return ordered.select("slot", "shard", offset.alias("byte_offset"), "n_tokens", "doc_ids", F.crc32("ids").alias("ids_crc32"))
