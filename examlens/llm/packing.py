"""Packing documents into training sequences of a fixed number of tokens.

Each document is cut into whole sequences and one shorter rest. First-fit
decreasing then places the pieces, longest first, into the first sequence with
room; a tournament tree of free room finds it in logarithmic time. Pieces are
packed in groups dealt by a hash of the whole piece, so each task holds one
bounded group and groups need nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.llm.tokens import encode

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 8192
END_OF_DOCUMENT = b"\0\0\0\0"


def token_pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids, ended by id 0, in pieces of at most ``most``.

    Columns: ``doc_id``, ``start`` (ids before the piece), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids) and ``doc_tokens``. A null
    text counts as empty, which leaves the closing id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                pieces = []
                for row, text in enumerate(rows.column(1).to_pylist()):
                    ids = encode(text or "", vocabulary) + END_OF_DOCUMENT
                    for at in range(0, len(ids), 4 * most):
                        piece = ids[at : at + 4 * most]
                        pieces.append((row, at // 4, len(piece) // 4, piece, len(ids) // 4))
                row, *columns = (pa.array(column) for column in zip(*pieces, strict=True))
                yield pa.RecordBatch.from_arrays([rows.column(0).take(row), *columns], names)

    names = ["doc_id", "start", "length", "tokens", "doc_tokens"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there."""
    leaves = 1 << (max(len(lengths), 1) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room below it; leaf i is bin i
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES, seed: int = 0) -> DataFrame:
    """``pieces`` with the sequence each one lies in and its offset there.

    Reads the column ``length`` (from 1 to ``capacity``) and carries all
    others. Every piece lies in one sequence, repeated pieces included, and
    the pieces of a sequence follow one another without gaps.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        waiting: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number, waiting
            table = pa.Table.from_batches(waiting).drop_columns(["_deal"])
            waiting = []
            bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(bins + number))
            number += int(bins.max()) + 1
            yield from table.append_column("offset", pa.array(offsets)).to_batches(max_chunksize=4096)

        for batch in batches:
            while batch.num_rows:
                taken = group - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, taken))
                batch = batch.slice(taken)
                if sum(b.num_rows for b in waiting) == group:
                    yield from packed()
        if waiting:
            yield from packed()

    schema = T.StructType(list(pieces.schema.fields))
    schema.add("sequence_id", "long").add("offset", "long")
    dealt = pieces.withColumn("_deal", F.xxhash64(F.lit(seed), *pieces.columns))
    # Sorted, so that a task run again packs the same groups.
    return dealt.repartition("_deal").sortWithinPartitions("_deal").mapInArrow(place, schema)


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of all documents, packed into sequences of ``capacity``.

    An empty table gives no pieces.
    """
    return pack(token_pieces(docs, vocabulary, capacity), capacity)
