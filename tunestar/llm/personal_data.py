"""Personal data in texts: fixed forms, and identifiers that their context gives away.

Emails, IP addresses, payment cards and phone numbers have fixed forms. They also seed a
search for identifiers without one. The two words before a seed make a pattern. Patterns
form a graph with what follows them, whole seeds and other tokens with digits, and scores
flow over it: a pattern is worth the mean of its tokens, a token the best of its patterns,
and seeds are worth 1. Tokens after a pattern that many different seeds support, and hardly anything
else follows, are reported as well.

Everything is built-in column functions. Patterns start at the end of the last match or
where no run of the same characters is under way, and never give back what they took, so
a long run is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import checkpoint_dir

#: Kind, form, and a cheap test that any text with a match passes.
FORMS = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    ("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][0-9 -]{14,}[0-9]"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
]
_CODE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

ROUNDS = 3
MIN_SCORE = 0.9
MIN_SEEDS = 5
MIN_DIGITS = 4


def _matches(text: Column, form: str, may_match: Column) -> Column:
    """Matches of ``form`` in order: start and end in characters, the match, and the 80 characters before it."""
    pieces = F.zip_with(F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0)),
                        lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string>>)")

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        before = F.right(F.concat(seen["tail"], F.right(piece["before"], F.lit(80))), F.lit(80))
        here = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"), before.alias("before"))
        tail = F.right(F.concat(before, F.right(F.coalesce(piece["match"], F.lit("")), F.lit(80))), F.lit(80))
        return F.struct(end.alias("at"), tail.alias("tail"), F.when(piece["match"].isNull(), seen["found"]).otherwise(
            F.concat(seen["found"], F.array(here))).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("found"))
    return F.when(may_match, F.aggregate(pieces, start, step, lambda seen: seen["found"])).otherwise(none)


def _pattern(match: Column) -> Column:
    """The two words before a match; empty if there are fewer or no blank follows them."""
    return F.lower(F.regexp_extract(match["before"], r"(?<!\S)(\S+\s+\S+)\s+$", 1)).alias("pattern")


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    # Luhn: from the right, every second digit counts double, less 9 where that exceeds 9.
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)


def personal_data(docs: DataFrame, min_score: float = MIN_SCORE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per row with ``doc_id`` and arrays of spans.

    ``base``: spans of fixed form as ``(kind, start, end)``, by kind as in ``FORMS`` and then
    by start, in characters, end exclusive. ``found``: further spans of kind ``context``. Each
    kind is matched on its own from left to right, so kinds may overlap. A null text is empty.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = []
    for kind, form, hint in FORMS:
        may = text.contains(hint) if hint == "@" else text.rlike(hint)
        valid = F.filter(_matches(text, form, may), lambda m: _valid(kind, m["match"]))
        spans.append(F.transform(valid, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"], m["end"], m["match"].alias("token"), _pattern(m))))
    codes = F.transform(_matches(text, _CODE, text.rlike("[0-9]")), lambda m: F.struct(
        m["start"], m["end"], m["match"].alias("token"), _pattern(m)))
    rows = docs.select("doc_id", F.concat(*spans).alias("known"), codes.alias("codes")).checkpoint(eager=True)
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    # Of forms at one place, such as an address within an email, the longest is the seed.
    inner = F.exists("known", lambda s: (s["start"] <= F.col("c.start")) & (s["end"] >= F.col("c.end")) & (
        s["end"] - s["start"] > F.col("c.end") - F.col("c.start")))
    seeds = rows.select("known", F.explode("known").alias("c")).where((F.col("c.pattern") != "") & ~inner).select("c.pattern", "c.token")
    tokens = rows.where(F.size("codes") > 0).select("row", "known", F.explode("codes").alias("c")).where(
        (F.col("c.pattern") != "") & ~F.exists("known", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
    ).select("row", "c.*")
    patterns = _trusted_patterns(seeds.withColumn("seed", F.lit(True)).unionByName(
        tokens.select("pattern", "token", F.lit(False).alias("seed"))), min_score, min_seeds)
    looks_coded = F.length(F.regexp_replace("token", "[^0-9]", "")) >= MIN_DIGITS
    found = tokens.where(looks_coded).join(patterns, "pattern").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("found"))
    base = F.transform("known", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return rows.join(found, "row", "left").select(
        "doc_id", base.alias("base"), F.coalesce("found", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")).alias("found"))


def _trusted_patterns(tokens: DataFrame, min_score: float, min_seeds: int) -> DataFrame:
    """Patterns worth at least ``min_score`` that precede ``min_seeds`` different seeds."""
    links = tokens.groupBy("pattern", "token").agg(F.max("seed").cast("double").alias("seed")).checkpoint(eager=True)
    scored = links.withColumn("worth", F.col("seed"))
    for _ in range(ROUNDS):
        worth = scored.groupBy("pattern").agg(F.avg("worth").alias("score"), F.sum("seed").alias("seeds"))
        best = links.join(worth, "pattern").groupBy("token").agg(F.max("score").alias("best"))
        scored = links.join(best, "token").withColumn("worth", F.greatest("seed", "best"))
    return worth.where((F.col("score") >= min_score) & (F.col("seeds") >= min_seeds)).select("pattern")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind, _, _ in FORMS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "found")).alias("spans"))
