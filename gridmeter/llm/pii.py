"""Personal data in texts: exact patterns, and candidates judged by boosted trees.

Base spans are e-mail addresses, IP addresses, payment card and phone numbers
that pass their format's rules.  Wider generators propose everything that
resembles them, overlapping or not.  Proposals that no rule allows, such as
numbers of a wrong length, are no personal data.  From these and the base spans,
also written in other ways, boosted trees learn what format and context tell.
They judge the remaining proposals: those above a threshold calibrated for
precision are added to the base spans.

All steps are built-in functions.  Texts are read once; everything after that
works on the few spans found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.staging import staged, stored, with_row_key

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and looks back to the start of a run find the same
# matches as the plain patterns, in linear time and without recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for each kind to be looked for.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?+[0-9]){12}",
    "phone": r"\+[0-9]",
}
#: High-recall generators and the kind that their spans are reported as.
GENERATORS = {
    "email": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\x20?+[\[(]?+\.[\])]?+\x20?+[0-9]++){3}+",
    "card": r"[0-9](?:[\x20._/-]{0,3}+[0-9]){12,}+",
    "phone": r"[+(]?[0-9](?:[\x20().:/-]{0,2}+[0-9]){6,}+",
}
GENERATOR_HINTS = {
    "email": "@",
    "ip": r"[0-9]\x20?+[\[(]?+\.[\])]?+\x20?+[0-9]",
    "card": r"[0-9](?:[\x20._/-]{0,3}+[0-9]){12}",
    "phone": r"[0-9](?:[\x20().:/-]{0,2}+[0-9]){6}",
}
#: What the trees see.  What the rules test, such as the number of digits or a leading plus, isn't part of it.
FEATURES = ("dots", "dashes", "spaces", "slashes", "colons", "bracket", "groups", "cue", "assigned", *[f"is_{k}" for k in KINDS])
#: Matches of a text that are put into one list at a time.
MATCHES_PER_BLOCK = 64
#: The threshold is the lowest score above which this share of held-out candidates are personal data.
PRECISION = 0.99


def located(text: Column, pattern: str, hint: str) -> Column:
    """Matches from left to right as structs of start, end, found text and the 24 characters before."""
    both = F.lit(rf"(?s)\G(.*?)({pattern})")
    empty = F.expr("CAST(array() AS array<struct<start: int, end: int, found: string, before: string>>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        match = F.struct(
            start.alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["gap"], F.lit(24)).alias("before")
        )
        return F.struct(end.alias("at"), F.concat(state["matches"], F.array(match)).alias("matches"))

    pairs = F.arrays_zip(F.regexp_extract_all(text, both, F.lit(1)).alias("gap"), F.regexp_extract_all(text, both, F.lit(2)).alias("found"))

    def block(i: Column, pairs: Column) -> Column:
        return F.slice(pairs, i * MATCHES_PER_BLOCK + 1, F.lit(MATCHES_PER_BLOCK))

    def size(pairs: Column) -> Column:
        return F.aggregate(pairs, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["found"]))

    def matches(pairs: Column, start: Column) -> Column:
        state = F.struct(start.alias("at"), empty.alias("matches"))
        return F.aggregate(pairs, state, step, lambda s: s["matches"])

    def in_blocks(pairs: Column) -> Column:
        # Adding to an array copies it, so long lists are built from short ones.
        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / MATCHES_PER_BLOCK).cast("int"))
        starts = F.aggregate(
            numbers, F.array(F.lit(0)), lambda at, i: F.concat(at, F.array(F.element_at(at, -1) + size(block(i, pairs))))
        )
        return F.flatten(F.zip_with(numbers, F.slice(starts, F.lit(1), F.size(numbers)), lambda i, at: matches(block(i, pairs), at)))

    # The one-element array has the pattern run once, however often its matches are used.
    found = F.transform(F.array(pairs), in_blocks)[0]
    return F.when(text.rlike(hint), found).otherwise(empty)


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.sequence(F.lit(0), F.length(digits) - 1)

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


#: The rules that a match of each kind must pass.
RULES = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m["found"], r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda m: F.length(digits_of(m["found"])).between(13, 19) & luhn(digits_of(m["found"])),
    "phone": lambda m: F.length(digits_of(m["found"])).between(9, 15),
}


#: Numbers with a date in them are no phone numbers.
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
#: The rules that a proposal must pass, however it is written.
WIDE_RULES = {
    "email": lambda m: m["found"].rlike(r"[\p{L}\p{N}][^@]*@[^@]*[\p{L}\p{N}]\.\p{L}{2}"),
    "ip": lambda m: F.forall(F.split(m["found"], "[^0-9]+"), lambda part: part.cast("double") <= 255),
    "card": RULES["card"],
    "phone": lambda m: RULES["phone"](m) & ~m["found"].rlike(DATE),
}


def features(candidates: DataFrame) -> DataFrame:
    """Format and context of each candidate as numbers."""
    found, before = F.col("found"), F.lower("before")

    def count(pattern: str) -> Column:
        return (F.length(found) - F.length(F.regexp_replace(found, pattern, ""))).cast("double")

    columns = {
        "dots": count(r"\."),
        "dashes": count("-"),
        "spaces": count(r"\x20"),
        "slashes": count("/"),
        "colons": count(":"),
        "bracket": count(r"[()\[\]]"),
        "groups": F.size(F.split(found, "[^0-9]+")).cast("double"),
        "cue": before.rlike(r"phone|tel|mail|card|call|contact|address|\bip\b").cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
    } | {f"is_{kind}": (F.col("kind") == i).cast("double") for i, kind in enumerate(KINDS)}
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates.withColumns(columns))


def rewritten(found: Column, kind: Column) -> Column:
    """A base span as it stands and in ways that the base patterns don't take."""
    national = F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]+", "")
    phones = F.array(found, national, F.translate(national, "-.", "  "), F.translate(national, " .", "--"), F.translate(national, " -", ".."))
    cards = F.array(found, F.translate(found, " -", ".."), F.translate(found, " -", "//"))
    addresses = F.array(found, F.replace(found, F.lit("."), F.lit("[.]")), F.replace(found, F.lit("."), F.lit(" . ")))
    ways = {"phone": phones, "card": cards, "ip": addresses}
    written = F.array(found)
    for name, spans in ways.items():
        written = F.when(kind == KINDS.index(name), spans).otherwise(written)
    return F.array_distinct(written)


def selected(candidates: DataFrame) -> DataFrame:
    """The candidates without a label that the trees take for personal data.

    All candidates with a label count: three quarters for the trees, the others for the threshold.
    """
    draw = F.pmod(F.xxhash64("key", "kind", "start"), F.lit(1_000_000))
    known = candidates.where("label IS NOT NULL").withColumn("held", draw % 4 == 0)
    written = F.when(F.col("label") == 1, rewritten(F.col("found"), F.col("kind"))).otherwise(F.array("found"))
    known = staged(known.withColumn("found", F.explode(written)), "known")
    classes = {bool(r.held): (r.low, r.high) for r in known.groupBy("held").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    if classes.get(False) != (0.0, 1.0) or True not in classes:
        return candidates.where("false")  # nothing to tell apart
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(features(known.where("NOT held")))

    def scored(df: DataFrame) -> DataFrame:
        return model.transform(features(df)).withColumn("score", vector_to_array("probability")[1])

    steps = scored(known.where("held")).select("label", F.floor(F.col("score") * 100).alias("score"))
    right, total, threshold = 0.0, 0, 101
    for row in steps.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect():
        right, total = right + row.right, total + row.n
        if right >= PRECISION * total:
            threshold = row.score
    return scored(candidates.where("label IS NULL")).where(F.floor(F.col("score") * 100) >= threshold)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, base and spans.

    ``base`` and ``spans`` are arrays of kind (its place in ``KINDS``), start
    and end in code points, end exclusive, in this order; ``spans`` holds the
    base spans and those added.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_row_key(stored(docs), "key").select("key", F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = rows.select(
        "key",
        "doc_id",
        *[located(text, PATTERNS[k], HINTS[k]).alias(k) for k in KINDS],
        *[located(text, GENERATORS[k], GENERATOR_HINTS[k]).alias(f"like_{k}") for k in GENERATORS],
    )
    found = staged(found, "matches")

    def spans(kind: str) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(
            F.filter(kind, RULES[kind]), lambda m: F.struct(number, m["start"].alias("start"), m["end"].alias("end"))
        )

    base = found.select("key", "doc_id", F.concat(*map(spans, KINDS)).alias("base"), *[f"like_{k}" for k in GENERATORS])
    base = staged(base, "base")
    proposals = [
        base.select("key", "base", F.lit(KINDS.index(k)).alias("kind"), F.inline(f"like_{k}")) for k in GENERATORS
    ]
    proposals = reduce(DataFrame.unionByName, proposals)
    overlap = F.exists("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    same = F.exists("base", lambda s: (s["kind"] == F.col("kind")) & (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    allowed = reduce(
        lambda rest, k: F.when(F.col("kind") == KINDS.index(k), WIDE_RULES[k]({"found": F.col("found")})).otherwise(rest), KINDS, F.lit(False)
    )
    # Parts of base spans of another kind teach nothing and are not added.
    label = F.when(same, 1.0).when(~allowed, 0.0)
    proposals = staged(proposals.where(same | ~overlap).withColumn("label", label).drop("base"), "candidates")
    added = selected(proposals).groupBy("key").agg(F.array_distinct(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return base.join(added, "key", "left").select("doc_id", "base", spans.alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
