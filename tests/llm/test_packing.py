"""Packing and token shards: exact round trips on rows that the tests build."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from examlens.llm.packing import first_fit_decreasing, packed_documents
from examlens.llm.tokens import default_vocabulary, encode
from examlens.llm.training_order import (
    in_training_order,
    materialised,
    permuted,
    read_slots,
    record_bytes,
    token_sequences,
    write_shards,
)

# Made up for the tests: texts with odd white space, marks and special tokens.
ODD = ["", None, " ", "a", "two  spaces", "tab\t and\n \nlines ", "it's  'quoted'", "é 中文 😀 x", "<|endoftext|> x", "w " * 3000]
SCHEMA = "doc_id long, text string, start string, length int"


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, text, "clash", i) for i, text in enumerate(texts)], SCHEMA)


def test_ids_equal_the_published_tokenizer(reference):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "bc", "'s", "1", "!", "\x1c", " ", "é", "中", "<|endoftext|>", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)] + [t or "" for t in ODD]
    for text in texts:
        assert np.frombuffer(encode(text, default_vocabulary()), "<u4").tolist() == reference(text), repr(text)


def test_first_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(1)
    for count in (0, 1, 2, 7, 200):
        lengths = rng.integers(1, 65, count)
        bins, offsets = first_fit_decreasing(lengths, 64)
        used, expected = [], {}
        for item in np.argsort(-lengths, kind="stable"):
            place = next((b for b, full in enumerate(used) if full + lengths[item] <= 64), len(used))
            if place == len(used):
                used.append(0)
            expected[item] = (place, used[place])
            used[place] += lengths[item]
        assert {i: (bins[i], offsets[i]) for i in range(count)} == expected


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, reference):
    rows = packed_documents(docs(spark, ODD * 3), default_vocabulary(), 64).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.tokens), "<u4").tolist()
        assert ids == [*reference(ODD[doc_id % len(ODD)]), 0]
        assert set(pieces.doc_tokens) == {len(ids)}
    assert rows.doc_id.nunique() == 3 * len(ODD)
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= 64


def test_repeated_rows_are_all_packed_and_empty_tables_give_nothing(spark):
    same = docs(spark, ["the same"]).unionByName(docs(spark, ["the same"]))
    assert packed_documents(same, default_vocabulary()).count() == 2
    assert packed_documents(same.where("false"), default_vocabulary()).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_slots_are_a_permutation_that_depends_on_the_key(size):
    slots = permuted(np.arange(size), size, 7)
    assert sorted(slots) == list(range(size))
    assert size < 64 or slots.tolist() != permuted(np.arange(size), size, 8).tolist()


def test_shards_are_read_back_from_any_slot(spark, scratch, reference):
    texts = [t for t in ODD if t] * 4
    sequences = token_sequences(docs(spark, texts).repartition(3), default_vocabulary(), 32)
    ordered = in_training_order(sequences, key=5, shard=50)
    write_shards(ordered, f"{scratch}/shards")
    expected = {row["slot"]: bytes(row["ids"]) for row in ordered.collect()}
    assert sorted(expected) == list(range(len(expected)))
    for first in (0, 49, 50, len(expected) - 1):
        found = read_slots(spark, f"{scratch}/shards", first, 32, 50).collect()
        assert {row["slot"]: bytes(row["ids"]) for row in found} == {s: i for s, i in expected.items() if s >= first}


def test_sequences_hold_all_ids(spark, reference):
    texts = [t for t in ODD if t]
    rows = token_sequences(docs(spark, texts).coalesce(1), default_vocabulary(), 32).orderBy("part", "place").collect()
    ids = [i for row in rows for i in np.frombuffer(row["ids"], "<u2").tolist()[: row["n_tokens"]]]
    assert ids == [i for text in texts for i in [*reference(text), 0]]
    assert all(len(row["ids"]) == 64 for row in rows)
    assert record_bytes(32) == 65


def test_an_empty_table_writes_no_sequence(spark, scratch):
    index = materialised(docs(spark, ["x"]).where("false"), default_vocabulary(), f"{scratch}/none")
    assert index.count() == 0
