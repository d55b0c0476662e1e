"""Benchmark passages inside training documents.

Normalised items are cut into blocks of a few words, and one Aho-Corasick
automaton over all blocks reads each normalised document once. A run of words
as long as a window always holds a whole block, so every shared run is found by
growing the blocks' hits in both directions. The automaton is as large as the
benchmark, not as all its overlapping windows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.offsets import points_before

WINDOW_WORDS = 13
BLOCK_WORDS = WINDOW_WORDS // 2 + 1
LEAST_SHARE = 20  # contaminated: at least one word in so many is hit
MOST_BENCHMARK_BYTES = 64 << 20

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TO_WORDS = bytes(ord(chr(c).lower()) if WORD.match(bytes([c])) and c < 128 else c if c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and other characters
    beyond ASCII."""
    return (text or "").encode().translate(TO_WORDS).split()


class Benchmark:
    """An automaton over the items' blocks, and the items to grow hits in."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.items = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        places = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            step = BLOCK_WORDS if len(words) >= WINDOW_WORDS else len(words)
            for at in range(0, len(words) - step + 1, step):
                places[b" ".join([b"", *words[at : at + step], b""])].append((number, at, step))
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            self.automaton.add_word(block.decode("latin-1"), found)
        if places:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(first word, end word, item number) of every longest run of words
        that an item shares with the document and that holds a window."""
        if not self.items or not words:
            return
        text = b" ".join([b"", *words, b""])
        ends = None
        reached: dict[tuple[int, int], int] = {}  # by item and shift: the word where its last run ended
        for last, places in self.automaton.iter(text.decode("latin-1")):
            if ends is None:
                ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            end = int(np.searchsorted(ends, last))
            for number, at, step in places:
                item = self.items[number][1]
                start = end - step
                if reached.get((number, start - at), 0) >= end:
                    continue
                first, stop = start, end
                while first > 0 and first - start + at > 0 and words[first - 1] == item[first - start + at - 1]:
                    first -= 1
                while stop < len(words) and stop - start + at < len(item) and words[stop] == item[stop - start + at]:
                    stop += 1
                reached[number, start - at] = stop
                if stop - first >= min(WINDOW_WORDS, len(item)):
                    yield first, stop, number

    def report(self, text: str | None, earlier: list[dict]) -> tuple:
        """What :data:`REPORT` lists, with the runs that other parts of the
        benchmark found in the same document."""
        words = words_of(text)
        found = [{"first": a, "stop": b, "item": self.items[n][0]} for a, b, n in self.runs(words)]
        runs, spans = [*earlier, *found], []
        for first, stop in sorted((run["first"], run["stop"]) for run in runs):
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], stop)
            else:
                spans.append([first, stop])
        items = sorted({run["item"] for run in runs})
        n_hit = sum(stop - first for first, stop in spans)
        return len(words), n_hit, items, original_spans(text, spans) if spans else [], runs


def original_spans(text: str, spans: list[list[int]]) -> list[dict[str, int]]:
    """Word spans as code-point spans of the original text."""
    data = text.encode()
    wanted = {first for first, _ in spans} | {stop - 1 for _, stop in spans}
    found = {n: word.span() for n, word in enumerate(WORD.finditer(data)) if n in wanted}
    points = points_before(data)
    return [{"start": int(points[found[a][0]]), "end": int(points[found[b - 1][1]])} for a, b in spans]


REPORT = (
    "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>, "
    "runs array<struct<first: long, stop: long, item: string>>"
)


@lru_cache(maxsize=1)
def _built(items: Broadcast) -> Benchmark:
    return Benchmark(items.value)


def _search(items: Broadcast):
    @F.pandas_udf(REPORT)
    def search(texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        benchmark = _built(items)
        rows = [benchmark.report(*row) for row in zip(texts, earlier, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans", "runs"])

    return search


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, name: str = "contamination", most: int = MOST_BENCHMARK_BYTES
) -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, ``n_hit`` (words
    inside a shared window), ``items`` (the ids found, sorted as strings),
    ``spans`` (of the hit passages, in code points of the original text) and
    ``contaminated``.

    A window is 13 words in a row of one item, or the whole of a shorter item.
    Null texts and items have no words and match nothing; items that share an
    id count once. The benchmark is sent to the executors in parts of at most
    ``most`` bytes, and each part reads the documents in turn, so its size is
    free; one part is the usual case.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    items = items.where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    parts = 1 if size <= most else 2 * size // most + 1
    found = F.array().cast("array<struct<first: long, stop: long, item: string>>")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        rows = spark.sparkContext.broadcast([tuple(row) for row in own.collect()])
        docs = docs.withColumn(name, _search(rows)("text", found))
        found = F.col(name)["runs"]
    report = F.col(name)
    enough = (report["n_hit"] > 0) & (LEAST_SHARE * report["n_hit"] >= report["n_words"])
    return docs.withColumn(name, report.withField("contaminated", enough).dropFields("runs"))
