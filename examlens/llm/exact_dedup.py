"""Groups of documents whose texts are equal but for white space.

A text's fingerprint is its bytes, read as one number in base 256, modulo a
prime: a polynomial hash. The fingerprints of two neighbouring chunks give
that of both together, the left one shifted by the right one's length, so the
chunks of a huge document are hashed by many tasks at once. Documents with one
fingerprint are then compared chunk by chunk, which makes the groups exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.storage import stored, with_ids

MODULUS = 2**128 - 159  # the largest prime below 2**128
CHUNK_BYTES = 1 << 20
HUGE_BYTES = 16 << 20
WHITE_SPACE = b" \t\n\v\f\r"


def chunk_print(chunk: bytes, modulus: int = MODULUS) -> tuple[int, int]:
    """Fingerprint and length of a chunk."""
    return int.from_bytes(chunk, "big") % modulus, len(chunk)


def joined_print(left: tuple[int, int], right: tuple[int, int], modulus: int = MODULUS) -> tuple[int, int]:
    """Fingerprint and length of two chunks in a row."""
    return (left[0] * pow(256, right[1], modulus) + right[0]) % modulus, left[1] + right[1]


def _chunks(text: str | None) -> list[bytes]:
    """The text without white space, in chunks; an empty one has one chunk."""
    data = (text or "").encode().translate(None, WHITE_SPACE)
    return [data[at : at + CHUNK_BYTES] for at in range(0, len(data) or 1, CHUNK_BYTES)]


def _text_prints(modulus: int):
    @F.pandas_udf("fingerprint binary, n_bytes long, text_sha256 string")
    def prints(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            chunks = _chunks(text)
            value, size = reduce(lambda a, b: joined_print(a, b, modulus), [chunk_print(c, modulus) for c in chunks])
            digest = hashlib.sha256()
            for chunk in chunks:
                digest.update(chunk)
            rows.append((value.to_bytes(16, "big"), size, digest.hexdigest()))
        return pd.DataFrame(rows, columns=["fingerprint", "n_bytes", "text_sha256"])

    return prints


def _explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(columns..., text) as (columns..., number, chunk, text_sha256), with the
    digest of the whole text beside its last chunk."""
    for batch in batches:
        names = [*batch.schema.names[:-1], "number", "chunk", "text_sha256"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.string()]
        ready: list[tuple] = []

        def flushed(rows: list[tuple], batch=batch, names=names, types=types) -> pa.RecordBatch:
            row, *added = (pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))
            return pa.RecordBatch.from_arrays([*(c.take(row) for c in batch.columns[:-1]), *added], names)

        for row in range(batch.num_rows):
            chunks, digest = _chunks(batch.column(batch.num_columns - 1)[row].as_py()), hashlib.sha256()
            for number, chunk in enumerate(chunks):
                digest.update(chunk)
                ready.append((row, number, chunk, digest.hexdigest() if number == len(chunks) - 1 else None))
                if sum(len(r[2]) for r in ready[-64:]) > 8 * CHUNK_BYTES or len(ready) == 1024:
                    yield flushed(ready)
                    ready = []
        if ready:
            yield flushed(ready)


def _huge_prints(docs: DataFrame, modulus: int) -> DataFrame:
    """Fingerprints of huge documents, whose chunks are dealt to all tasks."""

    @F.pandas_udf("value binary, size long")
    def hashed(chunks: pd.Series) -> pd.DataFrame:
        prints = [chunk_print(chunk, modulus) for chunk in chunks]
        return pd.DataFrame([(value.to_bytes(16, "big"), size) for value, size in prints], columns=["value", "size"])

    @F.pandas_udf("fingerprint binary, n_bytes long")
    def combined(parts: pd.Series) -> pd.DataFrame:
        rows = []
        for row in parts:
            prints = [(int.from_bytes(part["value"], "big"), part["size"]) for part in row]
            value, size = reduce(lambda a, b: joined_print(a, b, modulus), prints)
            rows.append((value.to_bytes(16, "big"), size))
        return pd.DataFrame(rows, columns=["fingerprint", "n_bytes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_points", "text")
    schema = f"row long, doc_id {id_type}, n_points int, number long, chunk binary, text_sha256 string"
    chunks = rows.mapInArrow(_explode_chunks, schema).repartition("row", "number")
    part = F.struct("number", "print.value", "print.size")
    return (
        chunks.withColumn("print", hashed("chunk"))
        .groupBy("row", "doc_id", "n_points")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"), F.max("text_sha256").alias("text_sha256"))
        .withColumn("print", combined("parts"))
        .select("doc_id", "n_points", "print.fingerprint", "print.n_bytes", "text_sha256")
    )


def text_prints(docs: DataFrame, modulus: int = MODULUS, huge: int = HUGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_points`` (code points of the original text),
    ``fingerprint``, ``n_bytes`` and ``text_sha256`` of every document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_points", F.length("text"))
    usual = texts.where(F.octet_length("text") <= huge).withColumn("print", _text_prints(modulus)("text"))
    columns = ["doc_id", "n_points", "print.fingerprint", "print.n_bytes", "print.text_sha256"]
    return usual.select(*columns).unionByName(_huge_prints(texts.where(F.octet_length("text") > huge), modulus))


def _unlike(docs: DataFrame, prints: DataFrame, shared: DataFrame, modulus: int) -> DataFrame:
    """Documents that differ from the first of their fingerprint, with their
    texts: (doc_id, fingerprint, n_bytes, other_text)."""
    key = ["fingerprint", "n_bytes"]
    texts = with_ids(docs.select("doc_id", "text"), prints.join(shared.select(*key), key).select("doc_id"))
    found = texts.withColumn("print", _text_prints(modulus)("text"))
    found = found.select("doc_id", "print.fingerprint", "print.n_bytes", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, fingerprint binary, n_bytes long, number long, chunk binary, text_sha256 string"
    chunks = found.mapInArrow(_explode_chunks, schema).drop("text_sha256")
    first = chunks.join(shared.select(*key, F.col("keeper.doc_id").alias("doc_id")), [*key, "doc_id"])
    first = first.select(*key, "number", F.col("chunk").alias("first_chunk"))
    differing = chunks.join(first, [*key, "number"]).where("chunk != first_chunk")
    differing = stored(differing.select("doc_id", *key).distinct())
    plain = F.translate("text", WHITE_SPACE.decode(), "").alias("other_text")
    return differing.join(found.select("doc_id", *key, plain), ["doc_id", *key])


def equal_texts(docs: DataFrame, modulus: int = MODULUS, huge: int = HUGE_BYTES) -> DataFrame:
    """One row per document with the document that stands for its text.

    Of equal texts the one with the most code points stays, then the smallest
    ``doc_id``. Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without white space). Null counts as an
    empty text. Rows that repeat a ``doc_id`` are one document: they are kept
    or dropped together. Among equal texts a row without an id stays only if
    no other row could.
    """
    prints = stored(text_prints(docs, modulus, huge))
    key = ["fingerprint", "n_bytes"]
    order = F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    sizes = [F.count("*").alias("group_size"), F.min(order).alias("keeper")]
    groups = stored(prints.groupBy(*key).agg(*sizes))
    unlike = stored(_unlike(docs, prints, groups.where("group_size > 1"), modulus))
    if not unlike.isEmpty():  # the fingerprint isn't enough: their texts tell them apart
        key = [*key, "other_text"]
        prints = prints.join(unlike, ["doc_id", "fingerprint", "n_bytes"], "left").fillna("", ["other_text"])
        groups = prints.groupBy(*key).agg(*sizes)
    keep = F.col("keeper.doc_id")
    return prints.join(groups, key).select(
        "doc_id",
        keep.alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
