"""Spelling variants: words of a corpus that differ by one edit.

Two words that differ by one inserted, deleted or replaced letter share their
first half or their last half. So each word is filed under both halves, the
last one read backwards, and only words of one file are compared. A file is a
sorted list, and one pass over it fills a band of the edit matrix for all words
it is compared with: the rows of the letters that a word shares with the one
before it are used again, and a list's stretch whose shared beginning is
already two edits away from every other word is passed over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.storage import stored

# One byte each in Latin-1: a to z and U+00C0 to U+00FF stay, all else parts words.
LETTERS = bytes(b if b in range(0x61, 0x7B) or b >= 0xC0 else 0x20 for b in range(256))
LEAST_LETTERS = 5
LEAST_COUNT = 3
MOST_COUNTED = 500_000  # words a task counts before it passes them on
BLOCK_LETTERS = 1 << 18  # letters of the words that are compared at once


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            # bytes.lower() changes A to Z only.
            counts.update((text.as_py() or "").encode("latin-1", "replace").lower().translate(LETTERS).split())
            if len(counts) > MOST_COUNTED:
                yield passed_on()
    yield passed_on()


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n`` in the column ``text``.

    A word is a whole run of the letters A to Z and U+00C0 to U+00FF, with A to
    Z in lower case. Words with fewer letters or occurrences than asked for are
    left out. Null and empty texts have no words.
    """
    counts = docs.select("text").mapInArrow(_counts, "word string, n long")
    counts = counts.where(F.length("word") >= least_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class _Words:
    """Sorted words of ``length`` letters or one less, as rows of letters."""

    def __init__(self, rows: list[tuple[str, int]], length: int, backwards: bool):
        self.words = [word for word, _ in rows]
        self.n = np.array([n for _, n in rows])
        padded = "".join([word.ljust(length + 2, "\0") for word in self.words])
        self.letters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(rows), length + 2)
        self.sizes = np.array([len(word) for word in self.words])
        self.ends = [word[: -(length // 2) - 1 : -1] for word in self.words] if backwards else None

    def shared(self) -> np.ndarray:
        """How many letters each word shares with the one before it."""
        return np.append(0, (self.letters[1:] != self.letters[:-1]).argmax(axis=1))


def _near_pairs(own: _Words, listed: _Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``own`` and ``listed`` are one edit apart, the longer one having
    ``length`` letters, among words that share their first half.

    Goes through the list letter by letter. Words of the list that begin alike
    form a stretch, and share one row of the edit matrix for each of ``own``
    that is at most one edit away from that beginning: the three cells around
    the diagonal. Further stretches take their rows on from there, and where no
    word of ``own`` is left, nothing is computed any more.
    """
    half, shared = length // 2, listed.shared()
    starts = np.flatnonzero(shared < half)
    word = np.arange(len(own.words))
    stretch = np.cumsum(shared < half) - 1 if own is listed else np.zeros(len(word), int)
    after = np.ones(len(word), np.int8)
    before, same = after, after - 1
    found = []
    for at in range(half, length + 1):
        if at >= length - 1:  # the first word of a stretch may end here
            short = own.sizes[word] < length
            near = np.where(short, before, same) == 1 if at == length else ~short & (after == 1)
            near &= listed.sizes[starts[stretch]] == at
            found.append((word[near], starts[stretch[near]]))
        if at == length or not len(word):
            break
        further = np.flatnonzero((shared <= at) & (listed.sizes > at))
        origin = np.searchsorted(starts, further, "right") - 1
        rows = np.bincount(stretch, minlength=len(starts))
        first, rows = (np.cumsum(rows) - rows)[origin], rows[origin]
        taken = np.repeat(first - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
        letter = np.repeat(listed.letters[further, at], rows)
        word, stretch = word[taken], np.repeat(np.arange(len(further)), rows)
        before, same, after = before[taken], same[taken], after[taken]
        before = np.minimum(before + (own.letters[word, at - 1] != letter), same + 1)
        same = np.minimum(np.minimum(same + (own.letters[word, at] != letter), after + 1), before + 1)
        after = np.minimum(after + (own.letters[word, at + 1] != letter), same + 1)
        kept = np.minimum(np.minimum(before, same), after) <= 1
        word, stretch, before, same, after = word[kept], stretch[kept], before[kept], same[kept], after[kept]
        starts = further
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (word, word)


def _summary(own: list[tuple], listed: list[tuple] | None, length: int, backwards: bool) -> pa.RecordBatch:
    """One row for each of ``own`` with near words in the list, by default
    ``own`` itself."""
    words = _Words(own, length, backwards)
    others = words if listed is None else _Words(listed, length, backwards)
    word, other = _near_pairs(words, others, length)
    if backwards:  # words that share both halves are counted where they stand forwards
        apart = np.array([words.ends[a] != others.ends[b] for a, b in zip(word.tolist(), other.tolist(), strict=True)], bool)
        word, other = word[apart], other[apart]
    turned = slice(None, None, -1 if backwards else 1)
    used = np.unique(other).tolist()
    order = np.zeros(len(others.words), int)
    order[sorted(used, key=lambda i: (-others.n[i], others.words[i][turned]))] = np.arange(len(used))
    by_word = np.lexsort((order[other], word))
    word, first, near = np.unique(word[by_word], return_index=True, return_counts=True)
    best = other[by_word][first]
    names = [pa.array([among.words[i][turned] for i in at], pa.string()) for among, at in ((words, word), (others, best))]
    return pa.RecordBatch.from_arrays([names[0], pa.array(near), pa.array(others.n[best]), names[1]], ["word", "n_near", "near_n", "near_word"])


def _files(batches: Iterator[pa.RecordBatch], block_letters: int) -> Iterator[tuple]:
    """(length, backwards), the words to compare and, for a large file only, a
    block of its list, from rows sorted by file."""
    file, own, listed, large = None, [], [], False
    for batch in batches:
        for length, backwards, part, in_list, word, n in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns), strict=True):
            this = length, backwards, part, word[: length // 2]
            if this != file:
                if file:
                    yield file[:2], own, listed if large else None
                file, own, listed, large = this, [], [], False
            if not in_list:
                own.append((word, n))
                continue
            large = True
            listed.append((word, n))
            if len(listed) * length > block_letters:
                yield file[:2], own, listed
                listed = []
    if file:
        yield file[:2], own, listed if large else None


def _near(block_letters: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small, small_kind = [], None  # small files are compared together
        for kind, own, listed in _files(batches, block_letters):
            if listed is not None:
                if own and listed:
                    yield _summary(own, listed, *kind)
                continue
            if small and (kind != small_kind or len(small) * kind[0] > block_letters):
                yield _summary(small, None, *small_kind)
                small = []
            if len(own) > 1:
                small += own
                small_kind = kind
        if small:
            yield _summary(small, None, *small_kind)

    return compared


def near_words(words: DataFrame, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """``word``, ``n_near``, ``near_n`` and ``near_word`` from ``words``
    (``word``, ``n``): how many words are one edit away, and the most frequent of
    them, the first in code-point order among equals.

    Words have at least two letters and stand in ``words`` once. A word can
    have two rows, one for each half. A file with more than ``block_letters``
    letters is compared in blocks, each by its own task, which reads the whole
    file as a stream; so no task holds more than a block.
    """
    length = F.length("word")
    ways = F.array(*[F.struct((length + more).alias("length"), F.lit(back).alias("backwards")) for more in (0, 1) for back in (False, True)])
    filed = words.select("n", "word", F.inline(ways))
    filed = filed.select("length", "backwards", F.expr("if(backwards, reverse(word), word)").alias("word"), "n")
    filed = filed.withColumn("half", F.expr("left(word, length div 2)"))
    file = ["length", "backwards", "half"]
    blocks = F.ceil(F.count("*") * F.col("length") / block_letters)
    large = stored(filed.groupBy(*file).agg(blocks.alias("blocks")).where("blocks > 1"))
    filed = filed.join(large, file, "left").withColumn("own", F.expr("coalesce(pmod(xxhash64(word), blocks), 0)"))
    roles = F.expr(
        """concat(array(struct(own AS part, false AS listed)),
                  if(blocks IS NULL, array(), transform(sequence(0L, blocks - 1), p -> struct(p AS part, true AS listed))))"""
    )
    dealt = filed.select(*file, "word", "n", F.inline(roles)).repartition(*file, "part")
    order = ["length", "backwards", "part", "half", "listed", "word"]
    dealt = dealt.sortWithinPartitions(*order).select("length", "backwards", "part", "listed", "word", "n")
    return dealt.mapInArrow(_near(block_letters), "word string, n_near long, near_n long, near_word string")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that its forms lead to.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so 64-bit counts allow 62 steps, or six rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onwards = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(reached.join(onwards, "root", "left").select("word", "root", "further"))
        if further.where("further is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 2, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of all
    ``words`` (``word``, ``n``), such as :func:`word_counts` returns.

    ``form`` is the usual spelling: the most frequent word one edit away (the
    first in code-point order among equals), if it is at least ``times`` as
    frequent; else it is null, as is its count ``form_n``. ``root`` is the last
    word that forms lead to, the word itself if it has none. ``n_near`` counts
    the words one edit away. An empty table gives none.
    """
    words = stored(words.select("word", "n"))
    near = near_words(words, block_letters)
    none = [F.lit(0).alias("n_near"), F.lit(None).cast("long").alias("near_n"), F.lit(None).cast("string").alias("near_word")]
    rows = words.select("word", "n", *none).unionByName(near.withColumn("n", F.lit(None).cast("long")))
    best = F.min(F.when(F.col("near_n").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near_word")))
    found = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = found.withColumn("form", F.when(usual, F.col("best.near_word"))).withColumn("form_n", F.when(usual, -F.col("best.less")))
    found = stored(found.drop("best"))
    roots = _roots(found.where("form is not null"))
    root = F.coalesce("root", "word").alias("root")
    return found.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
