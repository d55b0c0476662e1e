"""Exact and near duplicates and repeated passages against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import drop_equal_texts, drop_near_duplicates
from examlens.llm.components import connected_components
from examlens.llm.exact_dedup import chunk_print, equal_texts, joined_print
from examlens.llm.passages import repeated_passages, without_passages
from examlens.llm.simhash import fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, n_bytes int"
SPACE = str.maketrans("", "", " \t\n\v\f\r")


def docs(spark, rows):
    return spark.createDataFrame([(doc_id, text, "clash", 1) for doc_id, text in rows], SCHEMA)


def test_chunk_prints_compose():
    data = bytes(range(256)) * 5
    for cut in (0, 1, 700, len(data)):
        assert joined_print(chunk_print(data[:cut]), chunk_print(data[cut:])) == chunk_print(data)


# Made up for the test: few letters, so that many texts are equal.
def odd_texts(count, seed):
    rng = random.Random(seed)
    return [None, "", " \n", " ", *("".join(rng.choices("ab \n", k=rng.randrange(1, 7))) for _ in range(count))]


def expected_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(SPACE), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(g)[1], len(g), doc_id == min(g)[1]) for g in groups.values() for _, doc_id in g}


def test_equal_texts_match_brute_force_whatever_the_fingerprint(spark):
    rows = list(enumerate(odd_texts(150, 1)))
    expected = expected_groups(rows)
    # With a tiny modulus most fingerprints collide; with huge=2 most texts are hashed in parts.
    for options in ({}, {"modulus": 5}, {"huge": 2}):
        found = equal_texts(docs(spark, rows), **options).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected, options


def test_equal_texts_without_ids_or_rows(spark):
    rows = [(None, "same"), (1, "same"), (2, "sa me"), (2, "sa me"), (None, "other")]
    found = sorted((str(r["doc_id"]), r["group_size"], r["kept"]) for r in equal_texts(docs(spark, rows)).collect())
    assert found == [("1", 4, False), ("2", 4, True), ("2", 4, True), ("None", 1, True), ("None", 4, False)]
    assert equal_texts(docs(spark, rows).where("false")).count() == 0


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 9)] + [(-5, 60), (60, 61), (61, -5)]
    found = connected_components(spark.createDataFrame(links, "low long, high long")).collect()
    expected = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(9)} | {-5: -5, 60: -5, 61: -5}
    assert {row["node"]: row["component"] for row in found} == expected


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    base = [rng.choices(words, k=rng.choice([1, 2, 3, 60, 200])) for _ in range(40)]
    texts = [None, "", "  \n", "A b", "a B"]
    for text in base:
        texts.append(" ".join(text))
        for _ in range(3):
            changed = list(text)
            changed[rng.randrange(len(text))] = rng.choice(words)
            texts.append("\n".join(changed))
    rows = list(enumerate(texts))
    prints = [fingerprint(text) & (2**64 - 1) for text in texts]
    root = list(range(len(texts)))
    for a, b in combinations(root[:], 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
            kept, gone = sorted((root[a], root[b]))
            root = [kept if r == gone else r for r in root]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs(spark, rows)).collect()}
    assert found == {i: (f"{prints[i]:016x}", root[i]) for i in range(len(texts))}
    assert len(set(root)) < len(root)
    assert near_duplicates(docs(spark, rows).where("false")).count() == 0


def test_a_fingerprint_does_not_depend_on_the_blocks_it_is_counted_in(monkeypatch):
    text = " ".join(str(i % 97) for i in range(500))
    whole = fingerprint(text)
    monkeypatch.setattr("examlens.llm.simhash.BLOCK", 7)
    assert fingerprint(text) == whole and np.int64(whole) == whole


def sentence(rng, words=9):
    return " ".join(rng.choices([f"word{i}" for i in range(3000)], k=words)).capitalize() + ". "


def test_repeated_passages_are_cut_from_later_documents_only(spark):
    rng = random.Random(4)
    passage = "".join(sentence(rng) for _ in range(7))
    own = ["".join(sentence(rng) for _ in range(3)) for _ in range(5)]
    rows = [
        (3, own[0] + passage + own[1]),
        (7, own[2] + passage.upper().replace(" ", "  ") + own[3]),
        (9, passage),
        (10, own[4]),
        (11, None),
        (12, ""),
        (None, passage),
    ]
    table = docs(spark, rows)
    cuts = repeated_passages(table)
    found = {r["doc_id"]: r for r in without_passages(table, cuts).collect()}
    assert sorted(found) == [7, 9]
    assert found[7]["text"] == own[2] + own[3] and found[9]["text"] == ""
    (removed,) = found[7]["removed"]
    assert rows[1][1][removed["start"] : removed["end"]].split() == passage.upper().split()
    assert removed["first_ids"] == [3] and removed["words"] == 63
    assert repeated_passages(table.where("false")).count() == 0


def test_short_repeats_stay(spark):
    rng = random.Random(5)
    notice = "Made available under the terms of a free licence.\n"
    rows = [(i, sentence(rng, 30) + "\n" + notice) for i in range(20)]
    assert repeated_passages(docs(spark, rows)).count() == 0


def test_short_lines_do_not_hide_or_shorten_a_repeat(spark):
    rng = random.Random(6)
    passage = sentence(rng, 60)
    brief = sentence(rng, 14) + sentence(rng, 13)
    verse = "".join(sentence(rng, 3).replace(". ", "\n") for _ in range(12))
    rows = [
        (1, "Chapter 1\n" + passage),
        (2, "Chapter 2\n" + passage),
        (3, sentence(rng) + "Von. " + brief + "So it is. " + sentence(rng)),
        (4, sentence(rng) + "Ab. " + brief + "So it is. " + sentence(rng)),
        (5, "One\n" + verse + "Two"),
        (6, "Three\n" + verse + "Four"),
    ]
    table = docs(spark, rows)
    found = {r["doc_id"]: r["removed"] for r in without_passages(table, repeated_passages(table)).collect()}
    cut = {doc_id: [rows[doc_id - 1][1][c["start"] : c["end"]] for c in cuts] for doc_id, cuts in found.items()}
    assert cut == {2: [passage], 4: [brief + "So it is. "], 6: [verse]}
    assert [c["words"] for doc_id in (2, 4, 6) for c in found[doc_id]] == [60, 30, 36]


def plain_lines(rows):
    """The lines of each row, and the first place of each line: id, start, text."""
    lines = [(doc_id, text, text.splitlines(keepends=True)) for doc_id, text in rows]
    places = {}
    for doc_id, text, found in lines:
        start = 0
        for line in found:
            places.setdefault(line.strip(), []).append((doc_id, start, text))
            start += len(line)
    return lines, {line: min(found) for line, found in places.items()}


def test_repeats_match_a_plain_search_also_where_texts_share_an_id(spark):
    rng = random.Random(12)
    pool = [" ".join(rng.choices([f"word{i}" for i in range(500)], k=rng.randrange(5, 12))) + "\n" for _ in range(60)]
    rows = []
    for i in range(60):  # the longer heading keeps lines of one id from starting at one place
        heading = " ".join(rng.choices("abcdefgh", k=9)) + "z" * (2000 * (i % 2))
        rows.append((i // 2, f"{i} {heading}\n" + "".join(rng.choices(pool, k=rng.randrange(12)))))
    table = docs(spark, [*rows, rows[0]])
    lines, first = plain_lines(rows)
    for least_words in (1, 25):
        cuts = repeated_passages(table, least_words)
        found = {}
        for r in without_passages(table, cuts).collect():
            (text,) = {text for doc_id, text in rows if doc_id == r["doc_id"] and spliced(text, r["removed"]) == r["text"]}
            found[r["doc_id"], text] = [(c["start"], c["end"], c["words"]) for c in r["removed"]]
        expected = {}
        for doc_id, text, own in lines:
            start, runs = 0, []
            for line in own:
                end = start + len(line)
                if first[line.strip()] != (doc_id, start, text):
                    if runs and runs[-1][1] == start:
                        runs[-1] = (runs[-1][0], end, runs[-1][2] + len(line.split()))
                    else:
                        runs.append((start, end, len(line.split())))
                start = end
            if runs := [run for run in runs if run[2] >= least_words]:
                expected[doc_id, text] = runs
        assert found == expected


def spliced(text, removed):
    for cut in reversed(removed):
        text = text[: cut["start"]] + text[cut["end"] :]
    return text


def test_a_cut_leaves_other_texts_of_the_same_id_alone(spark):
    rng = random.Random(13)
    passage, other = sentence(rng, 60), sentence(rng, 60)
    rows = [(1, passage), (2, sentence(rng) + passage), (2, other)]
    table = docs(spark, rows)
    (row,) = without_passages(table, repeated_passages(table)).collect()
    assert (row["doc_id"], row["text"]) == (2, rows[1][1].removesuffix(passage))


@pytest.mark.parametrize("stage", [drop_equal_texts, drop_near_duplicates])
def test_stages_keep_one_row_of_each_text_whatever_the_ids(spark, stage):
    rng = random.Random(8)
    a, b, c, d = (sentence(rng, 40) for _ in range(4))
    rows = [(5, a), (5, a), (None, b), (None, b), (3, c), (7, c), (7, d), (None, a)]
    kept = stage(spark, docs(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "fingerprint", "n_bytes"]
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted([("5", a), ("None", b), ("3", c), ("7", d)])
