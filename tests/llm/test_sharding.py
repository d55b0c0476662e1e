"""Balanced shards against a plain heap over all groups."""

import heapq
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from examlens.llm.sharding import balanced_shards, scheduled


def plain_loads(sizes, shards):
    heap = [0] * shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, heap[0] + size)
    return sorted(heap)


@pytest.mark.parametrize("seed", range(20))
def test_runs_are_scheduled_as_single_groups_are(seed):
    rng = random.Random(seed)
    runs = [(size, rng.choice([1, 2, 9, 500, 3000])) for size in rng.sample(range(1, 400), 30)]
    runs = sorted([*runs, (rng.choice([1000, 900_000]), 1)], reverse=True)
    loads = [0] * 8
    for (size, count), taken in zip(runs, scheduled(runs, 8), strict=True):
        assert sum(taken) == count
        loads = [load + size * n for load, n in zip(loads, taken, strict=True)]
    assert sorted(loads) == plain_loads([size for size, count in runs for _ in range(count)], 8)


def sharded(spark, rows, shards=4):
    frame = spark.createDataFrame(rows, "doc_id long, text string, group string, size int, row int, slot int")
    found = balanced_shards(frame.repartition(6), F.col("text"), F.octet_length(F.coalesce("text", F.lit(""))) + 1, shards)
    assert found.columns == ["doc_id", "text", "group", "size", "row", "shard", "slot"]
    return found.collect()


def test_groups_stay_together_and_slots_have_no_gaps(spark):
    rng = random.Random(3)
    texts = ["x" * rng.randrange(1, 40) + rng.choice("abc") for _ in range(500)] + ["same"] * 300 + [None, None, "", "y" * 5000]
    found = sharded(spark, [(i % 50 or None, text, "g", 7, 1, 2) for i, text in enumerate(texts)])
    assert Counter(r["text"] for r in found) == Counter(texts)
    groups, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        groups[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += len(r["text"] or "") + 1
    assert all(len(shards) == 1 for shards in groups.values())
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert sorted(loads.values()) == plain_loads([n * (len(text or "") + 1) for text, n in Counter(texts).items()], 4)


def test_fewer_groups_than_shards(spark):
    assert sorted(r["shard"] for r in sharded(spark, [(1, "a", "", 0, 0, 0), (2, "b", "", 0, 0, 0)])) == [0, 1]
    assert sharded(spark, []) == []
