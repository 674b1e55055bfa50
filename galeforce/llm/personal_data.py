"""Personal data in texts: exact formats, and what several weak hints together give away.

Addresses, card and phone numbers in their exact formats are always reported.  Looser patterns propose more
places: numbers that run into others, phone numbers without a country code, disguised mail addresses.  On
every place four labelers vote for or against, or abstain: the format's own checks, lists of known
beginnings and endings, the words before it, and what it is attached to.  Expectation-maximisation over the
counted vote patterns estimates how far each labeler can be trusted.  The resulting probabilities, not the votes,
train the final classifier on how a place looks and where it stands, and that decides on the loose places.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.config import new_run_dir


class Kind(NamedTuple):
    name: str
    hint: str  # cheap pattern that any text with a match has
    exact: str
    loose: str
    known: str  # how numbers and addresses that exist begin or end
    cues: str  # words that announce one


# Repetitions are possessive (``++``) and start only where a match can, so that long texts take linear time.
KINDS = (
    Kind(
        "email",
        r"@|[(\[]at[)\]]",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
        r"(?i)[.)\] ](?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|pl|uk|us|ca|br|in|jp)$",
        r"mail|write|contact|reach",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"(?<![0-9A-Za-z])[0-9]{1,3} ?\. ?[0-9]{1,3} ?\. ?[0-9]{1,3} ?\. ?[0-9]{1,3}(?![0-9A-Za-z])",
        r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3]) ?\.",
        r"\bip\b|host|server|address|login",
    ),
    Kind(
        "card",
        r"[0-9][\x20-]?[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"(?<![0-9A-Za-z])[0-9](?:[\x20-]?[0-9]){12,18}(?![0-9A-Za-z])",
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
        r"card|visa|credit|debit|pay",
    ),
    Kind(
        "phone",
        r"[0-9][\x20().-]*[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"(?<![0-9A-Za-z+.-])\+?(?:[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
        r"^(?:\+?(?:1|7|20|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])\b|\()",
        r"phone|\btel\b|call|mobile|fax|dial",
    ),
)
CODE_CUES = r"token|secret|hash|sha|version|order|invoice|isbn|serial|[=\x22#/]\s*$"
LABELERS = ("format", "known", "context", "attached")
TRUST = 0.8  # first guess of how often a vote is right, worth ten votes
ROUNDS = 12
FEATURES = 4096  # hashed features; as many weights are all that the classifier has
CONTEXT = 40  # characters before a place that a labeler reads
BLOCK = 256
MASK = "\ufffc"  # stands for each character of a place that is already found


def _running_sum(values: Column) -> Column:
    """For each value the sum of all before it; in blocks, because every step of a fold copies what it has."""

    def fold(part: Column, first: Column) -> Column:
        start = F.struct(first.alias("next"), F.array().cast("array<bigint>").alias("seen"))
        return F.reduce(part, start, lambda s, v: F.struct((s["next"] + v).alias("next"), F.concat(s["seen"], F.array(s["next"])).alias("seen")))["seen"]

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, BLOCK))
    firsts = fold(F.transform(blocks, lambda b: F.reduce(b, zero, lambda total, v: total + v)), zero)
    return F.flatten(F.zip_with(blocks, firsts, fold))


def _with_matches(rows: DataFrame, text: str, kind: Kind, pattern: str, name: str) -> DataFrame:
    """Adds ``name``: the places of ``pattern``, left to right, with the text around them; offsets count code points."""
    rows = rows.withColumn("_gaps", F.when(F.col(text).rlike(kind.hint), F.split(text, pattern, -1)))
    rows = rows.withColumn("_found", F.when(F.size("_gaps") > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    rows = rows.withColumn("_gaps", F.when(F.size("_gaps") > 1, F.col("_gaps")))
    before = F.slice("_gaps", 1, F.size("_found"))
    sizes = F.zip_with(before, "_found", lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("long"))
    rows = rows.withColumn("_sizes", sizes).withColumn("_starts", _running_sum(F.col("_sizes")))
    places = F.transform(
        F.arrays_zip("_starts", before.alias("_before"), F.slice("_gaps", 2, F.size("_found")).alias("_after"), "_found"),
        lambda m: F.struct(
            (m["_starts"] + F.char_length(m["_before"])).alias("start"),
            (m["_starts"] + F.char_length(m["_before"]) + F.char_length(m["_found"])).alias("end"),
            m["_found"].alias("text"),
            F.right(m["_before"], F.lit(CONTEXT)).alias("before"),
            F.left(m["_after"], F.lit(1)).alias("after"),
        ),
    )
    return rows.withColumn(name, places)


def _passes(kind: str, text: Column) -> Column:
    """The checks of the exact format, on text that has its form."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        return F.regexp_replace(text, " ", "").rlike(r"^0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])(?:\.0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])){3}$")
    if kind == "card":
        twice = F.translate(digits, "0123456789", "0246813579")  # digit sums of the doubled digits
        pairs = F.transform(F.sequence(F.lit(1), n), lambda i: F.substr(F.when((n - i) % 2 == 1, twice).otherwise(digits), i, F.lit(1)).cast("int"))
        return F.when(n.between(13, 19), F.reduce(pairs, F.lit(0), lambda total, d: total + d) % 10 == 0).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _judged(kind: Kind, number: int, place: Column, exact: bool) -> Column:
    """A place with its votes and features; its text goes no further."""
    text, before, after = place["text"], F.lower(place["before"]), place["after"]
    last = F.right(before, F.lit(1))
    passes = _passes(kind.name, text)
    attached = last.rlike(r"[\p{L}0-9=\x22_/]") | after.rlike(r"[\p{L}0-9=\x22_/]")
    votes = (
        F.when(passes, 1).otherwise(-1),
        F.when(text.rlike(kind.known), 1).otherwise(-1),
        F.when(before.rlike(CODE_CUES), -1).when(before.rlike(kind.cues), 1).otherwise(0),
        F.when(attached, -1).otherwise(1),
    )
    shape = F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]+", "a")
    looks = (shape, passes.cast("string"), F.left(text, F.lit(2)), F.regexp_replace(last, r"\p{L}", "a"), F.regexp_replace(after, r"\p{L}", "a"), F.regexp_extract(before, r"(\p{L}*)\P{L}*$", 1))
    features = F.array(*(F.pmod(F.xxhash64(F.lit(number), F.lit(i), look), F.lit(FEATURES)).cast("int") for i, look in enumerate(looks)))
    return F.struct(F.lit(number).alias("kind"), place["start"].alias("start"), place["end"].alias("end"), F.lit(exact).alias("exact"), *(v.alias(name) for name, v in zip(LABELERS, votes, strict=True)), features.alias("features"))


def _with_kind(rows: DataFrame, number: int) -> DataFrame:
    """Adds ``places<number>``: the exact places of one kind in ``text``, then the loose ones in what they leave."""
    kind = KINDS[number]
    rows = _with_matches(rows, "text", kind, kind.exact, "_exact")

    def masked(gap: Column, match: Column) -> Column:
        return F.concat(gap, F.when(_passes(kind.name, match), F.repeat(F.lit(MASK), F.char_length(match))).otherwise(match))

    before = F.zip_with(F.slice("_gaps", 1, F.size("_found")), "_found", masked)
    left = F.concat(F.array_join(before, ""), F.get("_gaps", F.size("_found")))
    rows = rows.withColumn("_left", F.coalesce(left, "text"))
    rows = _with_matches(rows, "_left", kind, kind.loose, "_loose")
    exact = F.transform(F.filter("_exact", lambda p: _passes(kind.name, p["text"])), lambda p: _judged(kind, number, p, True))
    loose = F.transform("_loose", lambda p: _judged(kind, number, p, False))
    places = F.concat(*(F.coalesce(found, F.array()) for found in (exact, loose)))
    return rows.withColumn(f"places{number}", places).drop("_gaps", "_found", "_sizes", "_starts", "_exact", "_left", "_loose")


def _places(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``places`` of every document, by kind."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for number in range(len(KINDS)):
        rows = _with_kind(rows, number)
    return rows.select("doc_id", F.concat(*(f"places{number}" for number in range(len(KINDS)))).alias("places"))


def _trusted(votes: DataFrame) -> DataFrame:
    """Adds ``p``, how likely each vote pattern of a kind marks personal data, to the counted patterns (``n``).

    Each labeler is right with some chance when it votes, and each kind has some share of true places.
    Both are estimated in turns with ``p``.
    """
    trust, shares = dict.fromkeys(LABELERS, TRUST), [0.5] * len(KINDS)

    def likelihood() -> Column:
        odds = F.lit([math.log(s / (1 - s)) for s in shares])
        total = F.get(odds, F.col("kind"))
        for name, t in trust.items():
            total += F.col(name) * math.log(t / (1 - t))
        return 1 / (1 + F.exp(-total))

    for _ in range(ROUNDS):
        guessed = votes.withColumn("p", likelihood())
        right = [F.sum(F.when(F.col(name) > 0, F.col("p")).when(F.col(name) < 0, 1 - F.col("p")).otherwise(0) * F.col("n")) for name in LABELERS]
        cast = [F.sum(F.abs(name) * F.col("n")) for name in LABELERS]
        of_kind = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)) for k in range(len(KINDS))]
        true = [F.sum(F.when(F.col("kind") == k, F.col("n") * F.col("p")).otherwise(0)) for k in range(len(KINDS))]
        sums = [x or 0 for x in guessed.agg(*(c.alias(f"c{i}") for i, c in enumerate([*right, *cast, *true, *of_kind]))).first()]
        a, b, c = len(LABELERS), 2 * len(LABELERS), 2 * len(LABELERS) + len(KINDS)
        trust = {name: (r + 10 * TRUST) / (v + 10) for name, r, v in zip(LABELERS, sums[:a], sums[a:b], strict=True)}
        shares = [(t + 5) / (n + 10) for t, n in zip(sums[b:c], sums[c:], strict=True)]
    return votes.withColumn("p", likelihood())


def _weights(places: DataFrame) -> list[float]:
    """Log-odds of every hashed feature, learned from places and their probabilities; the last is that of any place."""
    spark = places.sparkSession
    counted = places.groupBy("kind", *LABELERS).agg(F.count("*").alias("n"))
    # At most one row for each kind and combination of votes.
    votes = spark.createDataFrame(counted.collect(), counted.schema).coalesce(1)
    taught = places.join(_trusted(votes).drop("n"), ["kind", *LABELERS])
    every = F.explode(F.concat("features", F.array(F.lit(FEATURES))))
    sums = taught.select(every.alias("feature"), "p").groupBy("feature").agg(F.sum("p"), F.sum(1 - F.col("p"))).collect()
    true, false = next(((t, f) for feature, t, f in sums if feature == FEATURES), (0.0, 0.0))
    prior = math.log((true + 1) / (false + 1))
    weights = [0.0] * FEATURES + [prior]
    for feature, t, f in sums:
        if feature < FEATURES:
            weights[feature] = math.log((t + 1) / (f + 1)) - prior
    return weights


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in every whole document.

    Returns for every row ``doc_id`` and ``spans``: ``kind``, ``start``, ``end`` (code points, end exclusive), ``exact`` and
    ``score``, by kind in the order above, then start.  Places in exact format always count, with score 1; others if the classifier
    gives ``least`` or more.  Spans of one kind don't overlap.  A null or empty text has none; repeated rows are treated
    alike, and columns besides ``doc_id`` and ``text`` are ignored.
    """
    path = f"{new_run_dir(docs.sparkSession, 'personal-data')}/places"
    rows = _places(docs)
    rows.write.parquet(path)
    rows = docs.sparkSession.read.schema(rows.schema).parquet(path)
    weights = F.lit(_weights(rows.select(F.inline("places"))))
    prior = F.get(weights, F.lit(FEATURES))

    def scored(place: Column) -> Column:
        odds = F.reduce(place["features"], prior, lambda total, f: total + F.get(weights, f))
        score = F.when(place["exact"], 1.0).otherwise(1 / (1 + F.exp(-odds)))
        names = F.lit([k.name for k in KINDS])
        return F.struct(place["kind"].alias("number"), place["start"].alias("start"), F.get(names, place["kind"]).alias("kind"), place["end"].alias("end"), place["exact"].alias("exact"), score.alias("score"))

    spans = F.array_sort(F.filter(F.transform("places", scored), lambda s: s["score"] >= least))
    return rows.select("doc_id", F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["exact"].alias("exact"), s["score"].alias("score"))).alias("spans"))
