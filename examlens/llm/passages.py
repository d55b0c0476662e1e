"""Passages that stand in several documents.

Lines are cut into sentences, and each sentence is normalised and hashed. Of
equal sentences across all documents the earliest one stays, by document and
place. The others are repeats, and where they follow one another in a document
for long enough, that passage is taken out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.storage import stored_compressed

LEAST_WORDS = 25  # shorter repeats, such as headings and licence lines, stay
UNIT_WORDS = 5

BREAK = re.compile(r"[.!?…。！？]\s+|\n\s*")
MARKS = re.compile(r"[\W_]+")


def units(text: str | None) -> Iterator[tuple[int, int, int, bytes]]:
    """(start, end, words, digest) of each sentence, with the white
    space after it. Case, punctuation and white space don't count. Each starts
    where the one before it ends.

    A sentence of a few words says little. It has two digests, one with the
    words before it and one with those after it, and so is only equal to another
    that stands in the same surroundings.
    """
    text, start, found = text or "", 0, []
    for end in [*(cut.end() for cut in BREAK.finditer(text)), len(text)]:
        words = MARKS.sub(" ", text[start:end].lower()).split()
        if words:
            found.append((start, end, len(words), " ".join(words)))
            start = end
    for number, (start, end, words, sentence) in enumerate(found):
        keys = [sentence]
        if (near := UNIT_WORDS - words) > 0:
            before = " ".join(unit[-1] for unit in found[max(0, number - near) : number]).rsplit(None, near)[-near:]
            after = " ".join(unit[-1] for unit in found[number + 1 : number + 1 + near]).split(None, near)[:near]
            keys = [" ".join(before) + "\n" + sentence] if len(before) == near else []
            keys += [sentence + "\t" + " ".join(after)] if len(after) == near else []
        for key in keys:
            yield start, end, words, xxhash.xxh3_128_digest(key.encode())


def _version(text: Column) -> Column:
    """Tells different texts of one ``doc_id`` apart."""
    return F.hash(F.coalesce(text, F.lit("")))


def _text_units(docs: DataFrame) -> DataFrame:
    names = ["doc_id", "version", "start", "end", "words", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = enumerate(rows.column(2).to_pylist())
                found = [(row, *unit) for row, text in texts for unit in units(text)]
                if found:
                    row, *columns = (pa.array(column) for column in zip(*found, strict=True))
                    keys = [rows.column(0).take(row), rows.column(1).take(row)]
                    yield pa.RecordBatch.from_arrays([*keys, *columns], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, version int, start long, end long, words long, digest binary"
    named = docs.where("doc_id is not null")
    # Where no id repeats, there is nothing to tell apart and less to shuffle.
    repeats = not named.groupBy("doc_id").count().where("count > 1").isEmpty()
    version = _version(F.col("text")) if repeats else F.lit(None).cast("int")
    texts = named.select("doc_id", version.alias("version"), "text")
    return texts.mapInArrow(cut, schema)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages to take out: ``doc_id``, ``version`` (which of the texts with
    this id; null where no id repeats), ``start``, ``end`` (code points of the original text), ``words``
    and ``first_ids``, the earliest documents that hold their sentences.

    Repeats of fewer than ``least_words`` words in a row are left out; with 1,
    every repeat is listed. Null and empty texts have none. Rows without an id
    are left alone. Different texts may share an id; rows equal in both are one
    document.
    """
    found = _text_units(docs)  # read twice: cheaper than to keep it
    place = F.struct("doc_id", "start", "version")
    groups = found.groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    # Stored, so that Spark can split the join at a sentence that is very common.
    repeated = stored_compressed(groups.where("copies > 1").drop("copies"))
    repeats = found.join(repeated, "digest").where(place != F.col("first"))
    unit = F.struct("start", "end", "words", F.col("first.doc_id").alias("first_id"))
    by_document = repeats.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(unit)).alias("units"))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, version, repeated in zip(batch["doc_id"], batch["version"], batch["units"], strict=True):
                runs: list[list] = []
                for unit in repeated:
                    if not runs or unit["start"] > runs[-1][-1]["end"]:
                        runs.append([])
                    runs[-1].append(unit)
                for run in runs:
                    words = sum({unit["start"]: unit["words"] for unit in run}.values())
                    if words >= least_words:
                        firsts = sorted({unit["first_id"] for unit in run})
                        rows.append((doc_id, version, run[0]["start"], run[-1]["end"], words, firsts))
            yield pd.DataFrame(rows, columns=["doc_id", "version", "start", "end", "words", "first_ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, version int, start long, end long, words long, first_ids array<{id_type}>"
    return by_document.mapInPandas(joined, schema)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents that lose a passage: ``doc_id``, the remaining ``text``,
    and ``removed``, what was taken out with its original offsets."""
    removed = F.array_sort(F.collect_list(F.struct("start", "end", "words", "first_ids"))).alias("removed")
    cuts = passages.groupBy("doc_id", "version").agg(removed)
    rest = F.expr("substring(text, int(element_at(removed, -1).end) + 1)")
    parts = F.expr(
        "transform(removed, (cut, i) -> substring(text, int(if(i = 0, 0, removed[i - 1].end)) + 1,"
        " int(cut.start - if(i = 0, 0, removed[i - 1].end))))"
    )
    text = F.concat(F.array_join(parts, ""), rest).alias("text")
    same_text = F.col("version").isNull() | (F.col("version") == _version(F.col("text")))
    return docs.select("doc_id", "text").join(cuts, "doc_id").where(same_text).select("doc_id", text, "removed")
