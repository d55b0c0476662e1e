"""Corpus jobs over a folder of small tables, against plain versions."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from examlens.llm import jobs

# Made up for the test.
TEXTS = ["", None, "same", "same", "a longer text", "größer", "b" * 3000, "c", "d", "same"]


def documents(spark, folder):
    rows = [(i, text, "en", "web", 0) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")


def test_balanced_document_shards(spark, scratch):
    documents(spark, scratch)
    found = jobs.balanced_document_shards(spark, scratch)
    assert dict(found.dtypes) == {
        "doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int"
    }
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found.collect():
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        shards[data].add(r["shard"])
    assert sum(map(len, slots.values())) == len(TEXTS) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))


def test_whitened_embeddings(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 5)).astype(np.float32).tolist()
    rows = [*enumerate(vectors), (60, vectors[0]), (61, None), (62, [0.0, None, 1.0, 1.0, 1.0]), (63, [float("inf")] * 5)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, scratch)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(found.dtypes)["deviation"] == "bigint"
    x = np.floor(np.array(vectors, dtype=np.float64) * 256).astype(int)
    assert Counter(r["vec_id"] for r in found.collect()) == {i: 4 for i in range(61)}
    for r in found.collect():
        row = x[r["vec_id"] % 60]
        assert (r["n"], r["deviation"]) == (60, ((60 * row - x.sum(axis=0)) ** 2).sum())
        assert r["identity_error"] < 1e-9
