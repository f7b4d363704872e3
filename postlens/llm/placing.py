"""Giving every piece of a large table its place in a plan that knows only how many pieces of each length there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``(length, first, last, each, sequence, offset)``: pieces of ``length`` with ranks from ``first`` up to before ``last`` fill the
#: sequences from ``sequence`` on, ``each`` of them side by side from ``offset``.
Run = tuple[int, int, int, int, int, int]
#: Pieces of one length numbered by one task.
NUMBERED_TOGETHER = 100_000


def place_pieces(pieces: DataFrame, counts: dict[int, int], runs: list[Run], order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` from their rank by ``order`` among pieces of equal ``length``.

    ``runs`` grows with the number of different lengths, not with the rows, so it may go to every task.
    """
    # numbered in parts, so that a very common length is not one task's work
    parts = 1 + max(counts.values(), default=0) // NUMBERED_TOGETHER
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy(*order)
    ranked = parted.withColumn("nth", F.row_number().over(within) - 1).join(before, ["length", "part"]).withColumn(
        "nth", F.col("nth") + F.col("before"))

    plan = pieces.sparkSession.createDataFrame(runs, "of long, first long, last long, each long, sequence long, at long")
    found = (F.col("length") == F.col("of")) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("last"))
    nth: Column = F.col("nth") - F.col("first")
    return ranked.join(F.broadcast(plan), found).select(
        *pieces.columns, (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"))
