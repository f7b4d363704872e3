"""Language and sentiment of post bodies from a word lexicon.

A body is split into maximal runs of Unicode letters, lower-cased.  Per post, the language with most hits wins (ties to
the smallest code); sentiment is the mean polarity of tokens whose polarity is not 0.

A lexicon of up to ``LOOKUP_WORDS`` rows becomes a constant inside the expression: a list of small maps, in which each
token finds its entry by its hash.  So a post is scored where it is, without a join.  A larger lexicon is joined to the
tokens instead; then only matched tokens reach the shuffle, after a partial aggregation per post and language.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER_RUN = r"\p{L}+"
#: Lexicon rows that may become part of an expression.
LOOKUP_WORDS = 20_000
ENTRIES = "array<map<string, array<struct<lang: string, polarity: double>>>>"


def tokens(body: Column) -> Column:
    """Maximal letter runs of a text, each lower-cased (split first, so lower-casing never splits a token)."""
    runs = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(LETTER_RUN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def lexicon_scores(posts: DataFrame, key_cols: Sequence[str], body: Column, lexicon: DataFrame) -> DataFrame:
    """Per post key: ``language, hits, sentiment_score, scored_tokens`` for posts with any lexicon hit."""
    words = posts.select(*key_cols, F.explode(tokens(body)).alias("word"))
    lex = lexicon.select("word", "lang", "polarity")
    matched = words.join(lex, "word")
    per_lang = (matched.groupBy(*key_cols, "lang")
                .agg(F.count(F.lit(1)).alias("hits"),
                     F.sum(F.when(F.col("polarity") != 0, F.col("polarity"))).alias("pol_sum"),
                     F.count(F.when(F.col("polarity") != 0, F.lit(1))).alias("pol_n")))
    per_post = (per_lang.groupBy(*key_cols)
                .agg(F.min_by("lang", F.struct(-F.col("hits"), F.col("lang"))).alias("language"),
                     F.max("hits").alias("hits"),
                     F.sum("pol_sum").alias("pol_sum"),
                     F.sum("pol_n").alias("scored_tokens")))
    return per_post.select(
        *key_cols, "language", F.col("hits").cast("bigint").alias("hits"),
        F.when(F.col("scored_tokens") > 0, F.col("pol_sum") / F.col("scored_tokens"))
        .otherwise(F.lit(0.0)).alias("sentiment_score"),
        F.col("scored_tokens").cast("bigint").alias("scored_tokens"))


def lookup_scores(body: Column, lexicon: DataFrame) -> Column | None:
    """``language, hits, sentiment_score, scored_tokens`` of a body as a struct, or None if the lexicon is too large for that."""
    rows = lexicon.select("word", "lang", "polarity", F.hash("word").alias("hash")).limit(LOOKUP_WORDS + 1).collect()
    if len(rows) > LOOKUP_WORDS:
        return None
    buckets: list[dict] = [{} for _ in range(1 + len(rows))]
    for row in rows:
        buckets[row["hash"] % len(buckets)].setdefault(row["word"], []).append({"lang": row["lang"], "polarity": row["polarity"]})
    table = F.from_json(F.lit(json.dumps(buckets)), ENTRIES)
    languages = sorted({row["lang"] for row in rows}) or [""]
    entries = F.flatten(F.array_compact(F.transform(
        tokens(body), lambda t: F.try_element_at(F.get(table, F.pmod(F.hash(t), F.lit(len(buckets)))), t))))

    def scores(found: Column) -> Column:
        hits = F.array(*(F.struct((-F.size(F.filter(found, lambda e: e["lang"] == lang))).alias("below"), F.lit(lang).alias("lang"))
                         for lang in languages))
        best, polar = F.array_min(hits), F.filter(found, lambda e: e["polarity"] != 0)
        total = F.aggregate(polar, F.lit(0.0), lambda total, e: total + e["polarity"])
        return F.struct(
            F.when(best["below"] < 0, best["lang"]).otherwise("unknown").alias("language"), (-best["below"]).cast("bigint").alias("hits"),
            F.when(F.size(polar) > 0, total / F.size(polar)).otherwise(0.0).alias("sentiment_score"),
            F.size(polar).cast("bigint").alias("scored_tokens"))

    return F.transform(F.array(entries), scores)[0]  # the entries are found once and read several times


def with_language(posts: DataFrame, key_cols: Sequence[str], body: Column, lexicon: DataFrame) -> DataFrame:
    """Add ``language, hits, sentiment_score, scored_tokens`` to every post (unknown / 0 without hits)."""
    found = lookup_scores(body, lexicon)
    if found is not None:
        scored = posts.withColumn("__scores", found)
        return scored.withColumns({c: F.col("__scores")[c] for c in ("language", "hits", "sentiment_score", "scored_tokens")}).drop("__scores")
    scores = lexicon_scores(posts, key_cols, body, lexicon)
    joined = posts.join(scores, list(key_cols), "left")
    return (joined.withColumn("language", F.coalesce(F.col("language"), F.lit("unknown")))
            .withColumn("hits", F.coalesce(F.col("hits"), F.lit(0).cast("bigint")))
            .withColumn("sentiment_score", F.coalesce(F.col("sentiment_score"), F.lit(0.0)))
            .withColumn("scored_tokens", F.coalesce(F.col("scored_tokens"), F.lit(0).cast("bigint"))))
