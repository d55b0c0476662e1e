"""Near-duplicate documents by SimHash fingerprints a few bits apart.

To find every pair within ``max_bits``, a fingerprint is cut into so few
segments that at least one of them differs by one bit at most. Each segment is
indexed once for each of its bits, with that bit blanked out: two segments
that differ by one bit agree in the variant without it. An equality join on
the variants gives all candidates, and the distance of each is checked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.components import connected_components
from examlens.llm.storage import stored

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
BITS = 64
BLOCK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's
    ``width``-word shingles, repeats included. A text of fewer words is one
    shingle; one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - width + 1)
    spans = list(zip(starts[:count].tolist(), (ends[-count:] - 1).tolist(), strict=True))
    totals = np.zeros(BITS, np.int64)
    for first in range(0, count, BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans[first : first + BLOCK]]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS)
        totals += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * totals > count).tobytes(), "big", signed=True)


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


def text_fingerprint(text: str) -> Column:
    """The fingerprint of a text column."""
    return F.pandas_udf(_fingerprints, "long")(text)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``low`` < ``high`` of the distinct ``fingerprint`` values that
    differ in at most ``max_bits`` bits, each pair once."""
    segments = max(2, 1 << (max_bits // 2).bit_length())  # a power of two over max_bits / 2
    width = BITS // segments
    blanks = []
    for bit in range(BITS):
        kept = (((1 << width) - 1) << (bit - bit % width)) & ~(1 << bit)
        kept -= (kept >> 63) << 64  # as a signed number
        blanks.append(F.struct(F.lit(bit).alias("bit"), F.lit(kept).cast("long").alias("kept")))
    indexed = prints.select("fingerprint", F.inline(F.array(*blanks)))
    variant = F.col("fingerprint").bitwiseAND(F.col("kept")).alias("variant")
    indexed = indexed.select("fingerprint", "bit", variant)
    low, high = indexed.alias("a"), indexed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return (
        low.join(high, ["bit", "variant"])
        .where(F.col("a.fingerprint") < F.col("b.fingerprint"))
        .where(F.bit_count(differing) <= max_bits)
        .where(F.col("bit") == _first_agreeing_bit(differing, width))
        .select(F.col("a.fingerprint").alias("low"), F.col("b.fingerprint").alias("high"))
    )


def _first_agreeing_bit(differing: Column, width: int) -> Column:
    """The first blanked bit with which a pair meets, so that one of the
    variants they share reports it: in the first segment that differs by at
    most one bit, that bit, or the segment's first if none differs."""
    options = []
    for first in range(0, BITS, width):
        part = F.shiftrightunsigned(differing, first).bitwiseAND(F.lit((1 << width) - 1))
        own = F.when(part == 0, first).otherwise(first + F.bit_count(part - 1))
        options.append(F.when(F.bit_count(part) <= 1, own))
    return F.coalesce(*options)


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of
    every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and ``component_id`` is the smallest ``doc_id`` that
    links reach. Documents that share a fingerprint are indexed as one, so
    copies cost nothing in the join. Null texts count as empty. Where no
    document of a component has an id, ``component_id`` is null.
    """
    prints = stored(docs.select("doc_id", text_fingerprint("text").alias("fingerprint")))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(links(classes, max_bits))
    classes = classes.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(firsts, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fingerprint").select("doc_id", digits, "component_id")
