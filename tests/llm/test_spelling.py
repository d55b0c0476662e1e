"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from examlens.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(words, times=2):
    rows = {}
    for word, n in words.items():
        near = [(-m, other) for other, m in words.items() if one_edit(word, other)]
        form = min(near) if near and -min(near)[0] >= times * n else None
        rows[word] = (n, len(near), form and form[1], form and -form[0])

    def root(word):
        return root(rows[word][2]) if rows[word][2] else word

    return {word: (row[2], root(word), row[0], row[1], row[3]) for word, row in rows.items()}


def found(frame):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in frame.collect()}


# Made up for the test: few letters, so that many words are near each other.
def odd_words(seed, count=400):
    rng = random.Random(seed)
    words = {"".join(rng.choices("abéß÷", k=rng.randrange(5, 10))): rng.choice([3, 3, 4, 6, 9, 50]) for _ in range(count)}
    return words | {"a" * 3000: 3, "a" * 2999: 7, "b" + "a" * 2999: 14, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24}


@pytest.mark.parametrize("block_letters", [1 << 20, 40])
def test_variants_match_all_pairs(spark, block_letters):
    words = odd_words(1)
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)
    assert found(spelling_variants(table, block_letters=block_letters)) == expected(words)


def test_each_near_pair_is_counted_once(spark):
    words = {"abcde": 3, "abXde": 3, "abcdef": 5, "bcdef": 4, "zzzzz": 3}
    near = near_words(spark.createDataFrame(list(words.items()), "word string, n long"))
    counts = Counter()
    for row in near.collect():
        counts[row["word"]] += row["n_near"]
    assert counts == {"abcde": 2, "abXde": 1, "abcdef": 2, "bcdef": 1}


def test_words_of_odd_texts(spark):
    texts = [None, "", "Über über ÜBER", "Words words; wOrds_words", "d×d÷d 12345", "x" * 50000, "Words"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts * 3], "text string, word string, n int")
    counts = {r["word"]: r["n"] for r in word_counts(docs, 4).collect()}
    assert counts == {"Über": 6, "über": 3, "words": 15, "d×d÷d": 3, "x" * 50000: 3}
    assert word_counts(docs.where("false")).count() == 0
    assert spelling_variants(word_counts(docs.where("false"))).count() == 0
