"""Dialogues rendered once from the view of each speaker.

To learn from every side of a conversation, each participant in turn becomes
the assistant. The others become named users, and only what the assistant says
is marked for training. A long dialogue is cut into segments, which begin with
what was last said before them and with the instructions in force.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.llm.storage import stored

INSTRUCTIONS = "system"  # a role that speaks to the assistant, not a participant
UNNAMED = "unknown"
SEGMENT_MESSAGES = 256
CONTEXT_MESSAGES = 16
BEGIN, END = "<|turn|>", "<|end|>"


def render(messages: list[dict], speaker: str) -> tuple[str, list[dict[str, int]]]:
    """The dialogue with ``speaker`` as assistant, and the spans to train on:
    that speaker's texts, each with the mark that ends it. Messages that are not
    ``own`` to the segment are there as context only."""
    parts, spans, at = [], [], 0
    for message in messages:
        role = message["role"]
        name = "assistant" if role == speaker else role if role == INSTRUCTIONS else f"user name={role}"
        head, body = f"{BEGIN}{name}\n", f"{message['text']}{END}\n"
        if role == speaker and message["own"]:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body) - 1})
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts), spans


def _numbered(rows: DataFrame) -> DataFrame:
    """Messages with their ``place`` in the dialogue and the number of
    instructions ``told`` before them. Each task numbers a range of the sorted
    messages, so a dialogue of any length is shared out."""
    order = ["conv_id", "turn", "role", "text", "copy"]
    rows = stored(rows.withColumn("copy", F.monotonically_increasing_id()))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("task", F.shiftright("at", 33)).withColumn("tells", (F.col("role") == INSTRUCTIONS).cast("long")))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("conv_id", "task").agg(F.count("*").alias("n"), F.sum("tells").alias("told"))
    counts = counts.select(
        "conv_id", "task", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"first_{c}") for c in ("n", "told")]
    )
    within = Window.partitionBy("conv_id", "task").orderBy("at")
    ranged = ranged.withColumn("n", F.row_number().over(within)).withColumn("so_far", F.sum("tells").over(within))
    return ranged.join(counts, ["conv_id", "task"]).select(
        "conv_id",
        "role",
        "text",
        (F.col("first_n") + F.col("n") - 1).alias("place"),
        (F.col("first_told") + F.col("so_far") - F.col("tells")).alias("told"),
    )


def _segments(rows: DataFrame, size: int, context: int) -> DataFrame:
    """Segments of long dialogues, once for each participant of the dialogue."""
    rows = stored(_numbered(rows))
    segment = F.expr(f"place div {size}")
    last_ones = F.col("place") % size >= size - context
    uses = F.filter(
        F.array(
            F.struct(segment.alias("segment"), F.lit(True).alias("own")),
            F.when(last_ones, F.struct((segment + 1).alias("segment"), F.lit(False).alias("own"))),
        ),
        lambda use: use.isNotNull(),
    )
    said = rows.select("conv_id", "role", "text", "place", F.inline(uses))
    # The latest instructions from before the context of each further segment.
    starts = rows.where((F.col("place") % size == size - context) & (F.col("told") > 0))
    told = F.explode(F.sequence(F.greatest(F.col("told") - context, F.lit(0)), F.col("told") - 1)).alias("told")
    starts = starts.select("conv_id", (segment + 1).alias("segment"), told)
    instructions = rows.where(F.col("role") == INSTRUCTIONS).join(starts, ["conv_id", "told"])
    said = said.unionByName(instructions.select("conv_id", "role", "text", "place", "segment", F.lit(False).alias("own")))
    messages = F.array_sort(F.collect_list(F.struct("place", "own", "role", "text")))
    segments = said.groupBy("conv_id", "segment").agg(messages.alias("messages"), F.max("own").alias("own")).where("own")
    messages = F.transform("messages", lambda m: F.struct(m["own"].alias("own"), m["role"].alias("role"), m["text"].alias("text")))
    speakers = rows.where(F.col("role") != INSTRUCTIONS).select("conv_id", F.col("role").alias("speaker")).distinct()
    return segments.join(speakers, "conv_id").select("conv_id", "segment", "speaker", messages.alias("messages"))


def perspectives(messages: DataFrame, segment_messages: int = SEGMENT_MESSAGES, context_messages: int = CONTEXT_MESSAGES) -> DataFrame:
    """One row per dialogue and participant: ``conv_id``, ``segment``,
    ``speaker``, ``n_turns``, ``text`` and ``train`` (code-point spans).

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Messages are ordered by
    turn, then role and text, and repeated ones stay. A dialogue with more than
    ``segment_messages`` is cut into segments of that many, each rendered for all
    participants of the dialogue. A further segment begins with the last
    ``context_messages`` before it and as many of the latest instructions from
    before these, none of which are trained on or counted in ``n_turns``. Marks
    of a turn inside a text or name lose their bars and can't be mistaken for
    real ones. A null role is named "unknown", a null text is empty, and a
    message without a ``conv_id`` is a dialogue of its own.
    """
    role, text = F.coalesce(F.regexp_replace("role", r"\s+", " "), F.lit(UNNAMED)), F.coalesce("text", F.lit(""))
    for mark in (BEGIN, END):
        role, text = (F.replace(value, F.lit(mark), F.lit(mark.replace("|", ""))) for value in (role, text))
    rows = messages.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    named = rows.where("conv_id is not null")
    long = stored(named.groupBy("conv_id").count().where(F.col("count") > segment_messages).select("conv_id"))
    message = F.struct("turn", F.lit(True).alias("own"), "role", "text")
    whole = named.join(long, "conv_id", "left_anti").groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
    whole = whole.unionByName(rows.where("conv_id is null").select("conv_id", F.array(message).alias("messages")))
    plain = F.transform("messages", lambda m: F.struct(m["own"].alias("own"), m["role"].alias("role"), m["text"].alias("text")))
    everybody = F.lit(None).cast("string").alias("speaker")
    dialogues = whole.select("conv_id", F.lit(0).cast("long").alias("segment"), everybody, plain.alias("messages"))
    if not long.isEmpty():
        dialogues = dialogues.unionByName(_segments(named.join(long, "conv_id", "left_semi"), segment_messages, context_messages))
    names = ["conv_id", "segment", "speaker", "n_turns", "text", "train"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                rows = []
                for row, (only, dialogue) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                    turns = sum(message["own"] for message in dialogue)
                    for speaker in [only] if only is not None else sorted({m["role"] for m in dialogue} - {INSTRUCTIONS}):
                        rows.append((row, speaker, turns, *render(dialogue, speaker)))
                if rows:
                    row, speaker, n_turns, text, train = zip(*rows, strict=True)
                    keys = [part.column(i).take(pa.array(row)) for i in (0, 1)]
                    columns = [pa.array(speaker), pa.array(n_turns), pa.array(text), pa.array(train, pa.list_(span))]
                    yield pa.RecordBatch.from_arrays([*keys, *columns], names)

    id_type = messages.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {id_type}, segment long, speaker string, n_turns long, text string, "
        "train array<struct<start: long, end: long>>"
    )
    return dialogues.mapInArrow(rotate, schema)
