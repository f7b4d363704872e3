"""Exact duplicates by naming blocks of text with integers.

A text is cut into blocks of fixed size.  Sorting the blocks gives equal blocks one integer name and different blocks
different ones.  Then adjacent names are paired and the pairs are named in the same way, until one name is left for the whole text.
Texts are equal exactly when they end with the same name after the same number of rounds: nothing rests on hashes
being free of collisions.

A block or pair that occurs once needs no entry in the table of names; its place in its document is name enough.  So only
repeated ones are joined back, and the rows per round halve.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import settle

BLOCK_BYTES = 4096
#: What tells the rows of ``docs`` apart: also two texts under one id.
ROW = ("doc_id", "text_check")


def with_names(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``parts`` with an integer ``name`` instead of the columns ``by``, equal where these are equal.

    Repeated values are numbered in sorted order.  Single ones get the negative number of their row.
    """
    repeated = parts.groupBy(*by).agg(F.count("*").alias("times")).where("times > 1").drop("times")
    names = settle(repeated.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id()), "names")
    same = reduce(lambda a, b: a & b, (parts[c].eqNullSafe(names[c]) for c in by))
    rest = [parts[c] for c in parts.columns if c not in by]
    named = parts.join(names, same, "left").select(*rest, names["name"])
    return settle(named.withColumn("name", F.coalesce("name", -1 - F.monotonically_increasing_id())), "named")


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document (``ROW``) with ``rounds`` and ``name``, which together are equal for equal texts only."""
    size = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("int")
    cut: Column = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.substring(
        F.col("text").cast("binary"), i * block_bytes + 1, F.lit(block_bytes)))
    blocks = docs.select(*ROW, size.alias("blocks"), F.posexplode(cut).alias("place", "block"))
    named, rounds, finished = with_names(blocks, ["block"]), 0, []
    while True:
        finished.append(named.where("blocks = 1").select(*ROW, F.lit(rounds).alias("rounds"), "name"))
        rest = named.where("blocks > 1")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, finished).dropDuplicates(ROW)
        pairs = rest.groupBy(*ROW, F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"),
                             F.shiftright("place", 1).alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"))
        named, rounds = with_names(pairs, ["left", "right"]), rounds + 1


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which documents have equal texts, and the one of each group that stays.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id with this text), ``group_size``, ``kept`` and
    ``text_sha256``.  Texts are compared as they are; null counts as empty.  Rows that repeat both id and text are one
    document given several times: each counts in ``group_size``, and they are kept or dropped together.  Other columns are not
    used.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_check"), text.alias("text"))
    names = text_names(texts, block_bytes)
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_check"), F.sha2(text, 256).alias("text_sha256"))
    same = rows["doc_id"].eqNullSafe(names["doc_id"]) & (rows["text_check"] == names["text_check"])
    known = settle(rows.join(names, same).select(rows["doc_id"], "text_sha256", "rounds", "name"), "identities")
    groups = known.groupBy("rounds", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return known.join(groups, ["rounds", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
