"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, which is written as Parquet in
between, so a stage that fails can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.contamination import with_contamination
from examlens.llm.exact_dedup import equal_texts
from examlens.llm.packing import packed_documents
from examlens.llm.simhash import near_duplicates
from examlens.llm.storage import stored_compressed, without_ids
from examlens.llm.tokens import default_vocabulary
from examlens.llm.toxicity import held_out, learn_toxicity
from examlens.session import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored as rather clean than toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return docs.where(model.score()("text") < 0.5)


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a stored number for each row, ``_row``, and the same
    with a ``doc_id`` that no two rows share. It sorts as the given one does,
    rows without one last."""
    docs = stored_compressed(docs.withColumn("_row", F.monotonically_increasing_id()))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("given"), "_row")
    return docs, docs.select(key.alias("doc_id"), "text")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text, white space aside."""
    docs, keyed = _with_row_keys(docs)
    return without_ids(docs, equal_texts(keyed).where("not kept").select("doc_id._row"), "_row").drop("_row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near duplicates."""
    docs, keyed = _with_row_keys(docs)
    return without_ids(docs, near_duplicates(keyed).where("doc_id != component_id").select("doc_id._row"), "_row").drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold benchmark passages to a notable part."""
    found = with_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), "_found")
    return found.where("not _found.contaminated").drop("_found")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents in sequences of equal length."""
    return packed_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``folder``."""
    target = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
