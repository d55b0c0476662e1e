"""Personal data in texts: by format, and by the words that lead up to it.

Email and IP addresses, card and phone numbers of a known format are found
first. They are the seeds: the words before them become patterns, and all
other phrases with digits or an at sign, also one written "(at)", become
instances of the patterns they follow. On this
graph a pattern scores by the share of its instances that are known to be of a
kind, and an instance by its patterns; the two are computed in turn. Phrases
that follow a pattern of high confidence and resemble the kind are personal
data too, even where their format is unknown. They count as known from then on,
so the other words that lead up to them become patterns in the next round, also
where no data of a known format stands.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# A match can only begin where a run of its first characters begins or where
# the last match ended, and no run is given back: so each text is read once.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# An at sign, also written out, with what is around it: "joe(at)example.com",
# "joe [at] example.com". Otherwise words that hold a digit, with single spaces
# between them.
AT = r"(?:@|[(\[](?i:at)[)\]])"
BEFORE_AT = r"(?=\S)[^\s@(\[]*+(?:[(\[](?!(?i:at)[)\]])[^\s@(\[]*+)*+"
ADDRESS = rf"{BEFORE_AT}(?: ?{AT} ?[^\s.@(\[]++\.[^\s.]\S*+|{AT}\S*+)"
NUMBER = rf"(?=[^\s0-9]*+[0-9])(?!{ADDRESS})\S++"
PHRASE = rf"(?<!\S)(?:{ADDRESS}|{NUMBER}(?: {NUMBER})*+)"

ROUNDS = 4  # each can learn patterns from what the one before it discovered
LEAST_KNOWN = 5  # different known identifiers that a pattern has led up to
LEAST_CONFIDENCE = 0.8
CONTEXT = 60  # characters before a phrase in which its pattern is looked for
BLOCK = 512


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        return found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _sums_before(numbers: Column) -> Column:
    """The struct (total, before): the sum of an array, and of all that stands
    before each of its elements."""
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(
        numbers,
        start,
        lambda sums, n: F.struct(
            (sums["total"] + n).alias("total"), F.concat(sums["before"], F.array(sums["total"])).alias("before")
        ),
    )


def running_sums(numbers: Column) -> Column:
    """The sum of all that stands before each element, in blocks, so that long
    arrays aren't copied for each element."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")),
        lambda block: _sums_before(F.slice(numbers, block * BLOCK + 1, BLOCK)),
    )
    moved = F.zip_with(
        blocks,
        _sums_before(F.transform(blocks, lambda block: block["total"]))["before"],
        lambda block, base: F.transform(block["before"], lambda n: n + base),
    )
    return F.when(F.size(numbers) > 0, F.flatten(moved)).otherwise(F.array().cast("array<int>"))


def _with_spans(texts: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds the array ``name`` of all matches: start, end (code points), the
    match, and the end of the text since the last one."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    texts = texts.withColumn("_found", found)
    gaps = F.when(F.size("_found") > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>"))
    pair = F.zip_with("_found", F.slice(gaps, 1, F.size("_found")), lambda match, gap: F.struct(match.alias("value"), gap.alias("gap")))
    texts = texts.withColumn("_pairs", pair)
    widths = F.transform("_pairs", lambda p: F.length(p["gap"]) + F.length(p["value"]))
    texts = texts.withColumn("_before", running_sums(widths))

    def span(pair: Column, before: Column) -> Column:
        start = before + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT)).alias("gap"))

    return texts.withColumn(name, F.zip_with("_pairs", "_before", span)).drop("_found", "_pairs", "_before")


def _with_seeds(texts: DataFrame, kind: str) -> DataFrame:
    """Adds the spans of a kind's known format as ``kind``, and the same with
    their values and what leads up to them as ``_kind``."""
    texts = _with_spans(texts, kind, FORMATS[kind])
    valid = F.filter(kind, lambda span: _valid(kind, span["value"]))
    texts = texts.withColumn(f"_{kind}", F.transform(valid, lambda span: span.withField("kind", F.lit(kind))))
    return texts.withColumn(kind, F.transform(f"_{kind}", lambda span: F.struct(span["start"], span["end"])))


def _blanked(text: Column, kind: str) -> Column:
    """The text with spaces in place of all data of a kind's known format."""
    found = F.regexp_extract_all(text, F.lit(FORMATS[kind]), F.lit(0))
    kept = F.transform(found, lambda value: F.when(_valid(kind, value), F.repeat(F.lit(" "), F.length(value))).otherwise(value))
    parts = F.zip_with(F.split(text, FORMATS[kind], -1), kept, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.array_join(parts, "")


def formatted_data(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, the spans of each kind's known format, and
    ``phrases``: these as seeds, with their ``kind``, and all else that could be
    an identifier, without one."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    for kind in KINDS:
        texts = _with_seeds(texts, kind)
    for kind in KINDS:
        texts = texts.withColumn("text", F.when(F.size(kind) > 0, _blanked(F.col("text"), kind)).otherwise(F.col("text")))
    texts = _with_spans(texts, "phrases", PHRASE)
    others = F.transform("phrases", lambda span: span.withField("kind", F.lit(None).cast("string")))
    seeds = [f"_{kind}" for kind in KINDS]
    return texts.withColumn("phrases", F.concat(*seeds, others)).drop("text", *seeds)


def _instances(found: DataFrame) -> DataFrame:
    """One row per phrase that words lead up to: where it is, its ``pattern``
    (the one or two words before it), and its ``kind`` if it is a seed."""
    phrase = F.col("phrase")
    exploded = found.select("row", F.explode("phrases").alias("phrase"))
    before = F.lower(phrase["gap"])
    longest = F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1)
    last = F.regexp_extract(before, r"(?:^|\s)(\S+)\s*$", 1)
    rows = exploded.select(
        "row", phrase["start"].alias("start"), phrase["end"].alias("end"), phrase["value"].alias("value"),
        phrase["kind"].alias("kind"), F.array_distinct(F.array(longest, last)).alias("patterns"),
    )
    rows = rows.withColumn("pattern", F.explode("patterns")).where("pattern != ''")
    return rows.withColumn("pattern", F.regexp_replace("pattern", r"\s+", " ")).drop("patterns")


def _resembles(kind: Column, value: Column) -> Column:
    """Whether a phrase could be of a kind although its format is another."""
    n_digits = F.length(_digits(value))
    return (
        ((kind == "email") & value.rlike(rf"(?i)[a-z0-9] ?{AT} ?[a-z0-9]"))
        | ((kind == "ip") & value.rlike("^[0-9a-fA-F:.]{7,}[,.;]?$"))
        | ((kind == "card") & n_digits.between(12, 19))
        | ((kind == "phone") & n_digits.between(7, 15))
    )


def trusted_patterns(instances: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern``, ``kind`` and ``confidence`` of the patterns that lead up to
    one kind of data.

    Seeds have score 1 for their kind. Each round scores a pattern by the mean
    score of its different instances, and every other instance that resembles
    the kind by the best pattern it follows. Instances that a trusted pattern
    leads up to are known from then on, as seeds are. A pattern needs
    ``LEAST_KNOWN`` different known instances to count at all.
    """
    edges = instances.groupBy("pattern", "value").agg(F.max("kind").alias("seed_kind"))
    edges = stored(edges)
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n_instances")).where(F.col("n_instances") >= LEAST_KNOWN)
    likely = F.filter(F.array(*map(F.lit, KINDS)), lambda kind: _resembles(kind, F.col("value")))
    kinds = F.when(F.col("seed_kind").isNull(), likely).otherwise(F.array("seed_kind"))
    links = edges.withColumn("kind", F.explode(kinds)).join(sizes, "pattern")
    links = stored(links.select("pattern", "value", "kind", "n_instances", F.col("seed_kind").isNotNull().alias("seed")))
    seeds = links.where("seed").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    scores, patterns = seeds, None
    for _ in range(rounds):
        known = F.count_if(F.col("score") >= LEAST_CONFIDENCE).alias("n_known")
        confidence = F.sum("score") / (F.first("n_instances") + 1)
        scored = links.join(scores, ["value", "kind"]).groupBy("pattern", "kind").agg(known, confidence.alias("confidence"))
        patterns = stored(scored.where(F.col("n_known") >= LEAST_KNOWN).select("pattern", "kind", "confidence"))
        found = links.where("not seed").join(patterns, ["pattern", "kind"])
        scores = seeds.unionByName(found.groupBy("value", "kind").agg(F.max("confidence").alias("score")))
    return patterns.where(F.col("confidence") >= LEAST_CONFIDENCE)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``; the spans of each kind found by format, in the columns
    ``email``, ``ip``, ``card`` and ``phone``; and in ``learned`` (kind, start,
    end) those found by their context.

    One row per document. Null texts count as empty; spans are in code points,
    the end exclusive.
    """
    found = stored(formatted_data(docs))
    instances = _instances(found)
    patterns = trusted_patterns(instances).withColumnRenamed("kind", "learned_kind")
    unknown = instances.where("kind is null").join(patterns, "pattern")
    unknown = unknown.where(_resembles(F.col("learned_kind"), F.col("value")))
    best = F.max_by("learned_kind", F.struct("confidence", "learned_kind")).alias("kind")
    spans = unknown.groupBy("row", "start", "end").agg(best)
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    learned = F.coalesce("learned", none).alias("learned")
    return found.join(spans, "row", "left").select("doc_id", *KINDS, learned)


def spans_text(kinds: Column) -> Column:
    """An array of (kind, start, end) as ``kind:start:end``, by kind as in
    :data:`KINDS` and then by start, joined by commas."""

    def listed(kind: str) -> Column:
        own = F.transform(F.filter(kinds, lambda s: s["kind"] == kind), lambda s: F.struct(s["start"], s["end"]))
        return F.transform(F.array_sort(own), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(listed, KINDS)), ",")
