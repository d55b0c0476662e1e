"""The corpus jobs over the tables of a folder, each returning its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.contamination import with_contamination
from examlens.llm.exact_dedup import equal_texts
from examlens.llm.packing import SEQUENCE_TOKENS, pack, token_pieces
from examlens.llm.passages import repeated_passages, without_passages
from examlens.llm.personal_data import KINDS, personal_data, spans_text
from examlens.llm.perspectives import perspectives
from examlens.llm.secrets import ACCESS, ASSIGN, CHECKED, HEX, secrets
from examlens.llm.sharding import balanced_shards
from examlens.llm.simhash import near_duplicates
from examlens.llm.tokens import default_vocabulary
from examlens.llm.toxicity import held_out, learn_toxicity
from examlens.llm.training_order import materialised
from examlens.llm.whitening import usable, whitened_vectors
from examlens.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its token ids."""
    pieces = token_pieces(_table(spark, folder, "documents"), default_vocabulary())
    digests = pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens")
    return pack(digests, SEQUENCE_TOKENS)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards in training order, to a new folder
    beside the checkpoints, and lists where each sequence lies."""
    target = scratch_folder(spark, "training-shards")
    index = materialised(_table(spark, folder, "documents"), default_vocabulary(), target)
    return index.withColumn("path", F.lit(target))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return perspectives(_table(spark, folder, "conversations"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return equal_texts(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind for known formats, their
    digest, and all spans with those learned from context."""
    found = personal_data(_table(spark, folder, "documents"))

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    base = F.concat(*[tagged(kind) for kind in KINDS])
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        _sha256(spans_text(base)).alias("base_sha256"),
        spans_text(F.concat(base, "learned")).alias("spans"),
    )


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that lose passages which stand in an earlier one."""
    docs = _table(spark, folder, "documents")
    return without_passages(docs, repeated_passages(docs))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    return near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learned from the labels of the
    documents that aren't held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = with_contamination(docs, _table(spark, folder, "benchmark"), "found")
    items = F.col("found")["items"]
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        _sha256(F.array_join(items, ",")).alias("items_sha256"),
        "found.contaminated",
        "found.spans",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, the digest of the spans of
    known formats, and all spans with those whose checksum was verified."""
    found = _table(spark, folder, "documents").select("doc_id", secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, (ASSIGN, ACCESS, HEX)),
        _sha256(listed(F.filter("found", lambda s: s["kind"] != CHECKED))).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place on the four strongest components of all distinct
    embeddings, which are first rounded down to 256ths, so that sums are exact."""
    rows = _table(spark, folder, "embeddings").where(usable("embedding"))
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    found = whitened_vectors(rows.select("vec_id", fixed.alias("x")), "vec_id")
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, of eight with nearly equal bytes; equal texts
    share one. A document's size is that of its text and a byte that ends it."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    rows = _table(spark, folder, "documents").select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(_sha256(text)).alias("digest")
    )
    found = balanced_shards(rows, F.col("digest"), F.col("size"), 8)
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
