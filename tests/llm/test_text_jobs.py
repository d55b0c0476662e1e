"""The corpus jobs' columns, and the pipeline, against plain versions that share
no code with the library. All texts, secrets and abuse are made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from examlens.llm import jobs

RNG = random.Random(11)
WORDS = [f"word{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcde"]
PASSAGE = " ".join(f"quiz{i}" for i in range(20))
CLEAN = [" ".join(RNG.choices(WORDS, k=40)) for _ in range(300)]
TOXIC = [" ".join([*RNG.choices(WORDS, k=20), "grumbix", *RNG.choices(WORDS, k=20)]) for _ in range(100)]
ODD = [
    None,
    "",
    " \n",
    "Write to é@x ann@example.org, b.c%d@x-y.co.uk or 10.0.0.1 and 1.2.3.999; 1.2.3.4.5",
    "Pay 4111 1111-1111 1111 or 4111 1111 1111 1112, call +1 (555) 010-7713. Not +1 2 3",
    "Ünit password = 'hunter22' API_KEY:abc token=abcdef12 " + "AKIA" + "Z9" * 9 + " AKIAshort " + "0af3" * 8 + " " + "0af3" * 5,
    "secret: " + "ab12" * 10 + "\n😀 passwd=\"x\" apikey=>no",
    CLEAN[0].replace(" ", "  \n"),  # equal to the first but for white space, and longer
    CLEAN[1].upper(),  # a near duplicate of the second
    PASSAGE + " " + CLEAN[2],
    "long " * 20_000,
]
TEXTS = [*CLEAN, *TOXIC, *ODD]
ITEMS = [(1, PASSAGE), (20, "quiz3 quiz4"), (3, None), (100, "never seen")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(TEXTS)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(300 <= i < 400)) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int"),
        "benchmark": (ITEMS, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def by_id(found):
    rows = {row["doc_id"]: row for row in found.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return rows


def test_packed_sequences(spark, folder, token_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.packed_sequences(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in enumerate(TEXTS):
        ids, at = token_ids(text), 0
        for row in sorted(pieces[doc_id], key=lambda row: row["start"]):
            part = ids[at : at + row["length"]]
            assert (row["start"], row["doc_tokens"], row["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += row["length"]
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_exact_duplicates(spark, folder):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in TEXTS]
    groups = defaultdict(list)
    for i, text in enumerate(plain):
        groups[text].append(i)
    for i, row in by_id(jobs.exact_duplicates(spark, folder)).items():
        group = groups[plain[i]]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert tuple(row[c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == (keep, len(group), i == keep, sha(plain[i]))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_spans(spark, folder):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) < 256 for part in found.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda found: 13 <= len(d := re.sub("[^0-9]", "", found)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15),
    }
    rows, seen = by_id(jobs.personal_data_spans(spark, folder)), set()
    for i, text in enumerate(TEXTS):
        spans = [(kind, *m.span()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text or "") if valid(m[0])]
        seen |= {kind for kind, *_ in spans}
        assert [rows[i][f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        assert (rows[i]["base_sha256"], rows[i]["spans"]) == (sha(listed(spans)), listed(spans))
    assert seen == set(kinds)


def test_secret_spans(spark, folder):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    rows, seen = by_id(jobs.secret_spans(spark, folder)), set()
    for i, text in enumerate(TEXTS):
        spans = [(kind, *m.span()) for kind, (p, group, least) in kinds.items() for m in re.finditer(p, text or "") if len(m[group]) >= least]
        spans.sort(key=lambda span: span[1])  # stable, so by kind where two start together
        seen |= {kind for kind, *_ in spans}
        assert [rows[i][f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        assert (rows[i]["base_sha256"], rows[i]["spans"]) == (sha(listed(spans)), listed(spans))
    assert seen == set(kinds)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, folder):
    prints = [plain_fingerprint(text) for text in TEXTS]
    root = list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
            kept, gone = sorted((root[a], root[b]))
            root = [kept if r == gone else r for r in root]
    rows = by_id(jobs.near_duplicate_groups(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def test_toxicity_scores(spark, folder):
    rows = by_id(jobs.toxicity_scores(spark, folder))
    for i, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5)
        assert row["predicted"] == int(300 <= i < 400)  # held-out rows too


def test_the_pipeline_packs_what_every_stage_keeps(spark, folder, token_ids):
    found = defaultdict(list)
    for row in corpus_pipeline.run(spark, folder).collect():
        found[row["doc_id"]].append((row["start"], bytes(row["tokens"])))
    first = len(CLEAN) + len(TOXIC)
    # Of the three empty texts the longest stays; the longer copy of the first text, too.
    dropped = {0, *range(300, 400), first, first + 1, first + 8, first + 9}
    assert sorted(found) == [i for i in range(len(TEXTS)) if i not in dropped]
    for doc_id, parts in found.items():
        assert b"".join(data for _, data in sorted(parts)) == token_ids(TEXTS[doc_id]).tobytes()
