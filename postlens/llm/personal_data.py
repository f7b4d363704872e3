"""Personal data in texts: fixed formats first, then identifiers that stand where such data usually stand.

E-mail addresses, IP addresses, payment cards and international phone numbers are found by their format.  They are the seeds of a
graph of values and cues, a cue being the word just before a value ("phone:", "call").  A cue is trusted as far as its
occurrences in all texts are followed by known values of one kind, and a number without a known format is trusted as far as
its cues are.  Both are scored in turn, so a number found by one cue can make others known.  Numbers whose kind is still unknown
say nothing about a cue.  Ordinary words and values of other kinds after it count against it, so ordinary words are never cues.

Everything is a DataFrame expression: positions come from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import settle

KINDS = ("email", "ip", "card", "phone")
#: The formats, written so that a search never goes back over what it has read: a run of characters that can't start a match
#: is skipped as a whole.  ``\G`` is the end of the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text can't have the format.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Groups of digits that may be an identifier without a known format.
NUMBER = r"(?<![^\x20\x09-\x0D(])[0-9]++(?:[\x20./-]?+[0-9]++)*+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CUE = r"(?:^|[\x20\x09-\x0D])([^\x20\x09-\x0D]{2,30})[\x20\x09-\x0D(]+$"


@dataclass(frozen=True)
class CueSettings:
    """A cue needs ``support`` different values and at least ``confidence``; ``rounds`` of scoring spread trust."""

    rounds: int = 3
    support: int = 3
    confidence: float = 0.8


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the last digit of a string of digits checks the others."""
    backwards = F.reverse(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """What a match of a format must fulfil besides."""
    count = F.length(digits(match))
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.when(count.between(13, 19), luhn(digits(match))).otherwise(False),
        "phone": count.between(9, 15),
        "": count.between(7, 19),
    }[kind]


def spans(text: Column, kind: str) -> Column:
    """Valid matches of a kind (``""``: any number) as ``kind`` (its place in ``KINDS``), ``start``, ``end`` and ``value``."""
    pattern = F.lit(PATTERNS.get(kind, NUMBER))
    number = F.lit(KINDS.index(kind) if kind else len(KINDS))
    fields = "array<struct<kind: int, start: int, end: int, value: string>>"
    nothing = F.array().cast(fields)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.zip_with(F.split(text, PATTERNS.get(kind, NUMBER), -1), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("match")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(number.alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        fits = pair["match"].isNotNull() & valid(kind, pair["match"])
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["found"], F.array(span).cast(fields))).otherwise(
            state["found"]).alias("found"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda state: state["found"])
    possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9][^A-Za-z]*[0-9]")
    return F.when(possible, found).otherwise(nothing)


def with_cues(text: Column, found: Column) -> Column:
    """Spans with the lower-case word before each."""
    def cue(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - 39, F.lit(1)), F.least(span["start"], F.lit(40)))
        return F.lower(F.regexp_extract(before, CUE, 1))

    return F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                 s["value"].alias("value"), cue(s).alias("cue")))


def trusted_values(seen: DataFrame, texts: DataFrame, settings: CueSettings) -> DataFrame:
    """Values without a known format that cues identify: ``value``, ``known`` (its kind) and ``trust``.

    ``seen`` has an occurrence per row (``kind``, ``value``, ``cue``); a kind beyond ``KINDS`` is unknown.
    """
    uses = settle(seen.where("cue != ''").groupBy("cue", "kind", "value").agg(F.count("*").alias("times")), "uses")
    seeds = uses.where(F.col("kind") < len(KINDS)).select(
        "cue", F.col("kind").alias("known"), "value", "times", F.lit(1.0).alias("trust"))
    others = uses.where(F.col("kind") == len(KINDS)).select("cue", "value", "times")
    # how often a cue stands anywhere: ordinary words also stand before a value now and then
    cues = settle(uses.select("cue").distinct(), "cues")
    words = texts.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D(]+")).alias("cue"))
    everywhere = settle(words.join(cues, "cue").groupBy("cue").agg(F.count("*").alias("everywhere")), "everywhere")

    trusted = seeds.select("value", "known", "trust").limit(0)
    for _ in range(settings.rounds):
        known = seeds.unionByName(others.join(trusted, "value").select(seeds.columns))
        unknown = others.join(trusted, "value", "left_anti").groupBy("cue").agg(F.sum("times").alias("unknown"))
        telling = F.col("everywhere") - F.coalesce("unknown", F.lit(0))
        good = known.groupBy("cue", "known").agg(
            F.sum(F.col("times") * F.col("trust")).alias("before"), F.count_distinct("value").alias("values")).join(
            everywhere, "cue").join(unknown, "cue", "left").withColumn(
            "trust", F.col("before") / F.greatest(telling, F.col("before"))).where(
            (F.col("values") >= settings.support) & (F.col("trust") >= settings.confidence))
        trusted = settle(others.join(good.select("cue", "known", "trust"), "cue").groupBy("value").agg(
            F.max_by("known", F.struct("trust", -F.col("known"))).alias("known"), F.max("trust").alias("trust")), "trusted")
    return trusted


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, settings: CueSettings = CueSettings()) -> DataFrame:
    """Where each text holds personal data.

    One row per row of ``docs``: ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (found by format), ``base_sha256`` of those
    spans, ``spans`` (these and the ones found by cues) and ``n_by_cue``.  A span is ``kind:start:end`` in characters, end exclusive;
    spans are ordered by kind as above, then start, and joined by commas.  A null text is empty and has no spans.  Other columns
    are not used.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    found = texts.withColumn("base", F.concat(*(spans(text, kind) for kind in KINDS))).withColumn("more", spans(text, ""))
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (m["start"] < b["end"]) & (b["start"] < m["end"])))
    marked = settle(found.select("doc_id", with_cues(text, F.col("base")).alias("base"), with_cues(text, apart).alias("more"))
                    .withColumn("row", F.monotonically_increasing_id()), "marks")
    seen = marked.select(F.explode(F.concat("base", "more")).alias("span")).select("span.kind", "span.value", "span.cue")
    trusted = trusted_values(seen, texts, settings)
    added = marked.select("row", F.explode("more").alias("span")).select("row", "span.*").join(
        trusted.select("value", "known"), "value").groupBy("row").agg(
        F.collect_list(F.struct(F.col("known").alias("kind"), "start", "end")).alias("added"))

    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    nothing = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    result = marked.join(added, "row", "left").select("doc_id", base.alias("base"), F.coalesce("added", nothing).alias("added"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return result.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                         written(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_by_cue"))
