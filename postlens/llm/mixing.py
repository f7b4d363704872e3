"""Mixing sources to target weights by whole documents.

Each source has a target in words.  A document is expected to occur ``rate`` times, where the rates of a source add up to
its target.  The whole part of the rate is certain: so many copies are always taken.  The rest is the chance of one more copy.
Those copies are drawn by Pareto order sampling: documents are ranked by random odds divided by the odds of their
chance, and taken in that order until the target is met; a document that is too long for what is left is passed over.  The
sample's size is thus fixed, while likelier documents still come first.

No source is ever sorted as a whole.  Word sums over fine bins of the rank value tell which bins fit as a whole, and only
some documents after these are ordered.  That is repeated until no document fits any more.  The decision for a source is then a
short list of limits, which is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
#: Bins of the rank value, in which a source's words are added up.
BINS = 1 << 14
#: Documents of a source that are taken or passed over one by one before its words are added up again; the last bin may exceed it.
ORDERED_TOGETHER = 1000
LIMITS = "array<struct<above: double, most: double>>"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_by_weight(groups: DataFrame, total: Column, by: Sequence[str] = ()) -> DataFrame:
    """``groups`` with ``given``: ``total`` shared by ``weight``, where nobody gets more than ``cap``.

    What a group can't take goes to the others by weight, until none is above its cap.  Groups fill up in the order of
    ``cap / weight``, so running sums in that order give the result without repetition.  ``groups`` has a row per source or
    per rate class of a source, never one per document.
    """
    order = Window.partitionBy(*by).orderBy("fills_at", "cap", "weight", "name")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = groups.withColumn("fills_at", F.col("cap") / F.col("weight")).withColumn("level", level)
    final = F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(Window.partitionBy(*by))
    given = F.when(F.col("fills_at") <= F.col("level"), F.col("cap")).otherwise(F.col("weight") * final)
    return levels.withColumn("final", final).withColumn("given", given).drop("fills_at", "level", "final")


def source_name(source: Column) -> Column:
    """A join key that is never null: a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Per source ``name``, its ``source_size`` and its ``target`` in words.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times all words.  No target is above
    ``most_copies`` times its source's size.
    """
    everything = Window.partitionBy()  # one row per source
    turn = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    groups = sized.groupBy("source", "name").agg(F.sum("size").alias("source_size")).select(
        "name", "source_size", weight.alias("weight"), (F.col("source_size") * float(most_copies)).alias("cap"),
        (F.sum("source_size").over(everything) * float(share)).alias("total"))
    return share_by_weight(groups, F.col("total")).select("name", "source_size", F.col("given").alias("target"))


def rates_of(sized: DataFrame, targets: DataFrame, most_copies: float) -> DataFrame:
    """Per source and preference: the ``certain`` copies of a document and the ``chance`` of one more."""
    classes = sized.where("size > 0").groupBy("name", "liking").agg(F.sum("size").alias("words")).join(targets, "name")
    shared = share_by_weight(
        classes.withColumns({"weight": F.col("words") * F.col("liking"), "cap": F.col("words") * float(most_copies)}),
        F.col("target"), ["name"])
    rate = F.round(F.col("given") / F.col("words"), 9)  # a rate that is whole but for rounding leaves nothing to draw
    return shared.select("name", "liking", F.floor(rate).cast("int").alias("certain"),
                         (rate - F.floor(rate)).alias("chance"))


def pareto_rank(draw: Column, chance: Column) -> Column:
    """Random odds divided by the odds of inclusion, mapped to (0, 1); null where nothing is to be drawn."""
    odds = F.try_divide(draw * (1 - chance), (1 - draw) * chance)
    return odds / (1 + odds)


def within(limits: Column, rank: Column, size: Column) -> Column:
    """Whether a document has at most the words of every limit that begins before its rank."""
    return F.forall(limits, lambda limit: (rank <= limit["above"]) | (size <= limit["most"]))


def draw_on(units: DataFrame, state: DataFrame) -> DataFrame:
    """The next ``state`` of each source that still has fitting ``units`` behind the rank ``after``."""
    fitting = units.join(state.select("name", "after", "gap"), "name").where("rank > after and size <= gap").withColumn(
        "bin", F.floor(F.col("rank") * BINS))
    earlier = Window.partitionBy("name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = fitting.groupBy("name", "bin").agg(
        F.sum("size").alias("words"), F.count("*").alias("units"), F.max("rank").alias("top"), F.first("gap").alias("gap"))
    bins = bins.withColumn("sum", F.col("words") + F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    bins = bins.withColumn("whole", F.col("sum") <= F.col("gap")).withColumn(
        "ordered", F.coalesce(F.sum(F.when(~F.col("whole"), F.col("units"))).over(earlier), F.lit(0)))
    taken = bins.groupBy("name").agg(F.max(F.when(F.col("whole"), F.col("sum"))).alias("sum"),
                                     F.max(F.when(F.col("whole"), F.col("top"))).alias("top"))
    last = bins.where(~F.col("whole") & (F.col("ordered") < ORDERED_TOGETHER)).select("name", "bin")
    singly = fitting.join(last, ["name", "bin"]).groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("singly"))

    def limit(above: Column, most: Column) -> Column:
        return F.array(F.struct(above.alias("above"), most.alias("most"))).cast(LIMITS)

    def add(now: Column, unit: Column) -> Column:
        fits = unit["size"] <= now["gap"]
        blocked = ~fits & (unit["size"] <= now["most"])
        return F.struct(
            F.when(fits, now["gap"] - unit["size"]).otherwise(now["gap"]).alias("gap"), unit["rank"].alias("after"),
            F.when(blocked, now["gap"]).otherwise(now["most"]).alias("most"),
            F.when(blocked, F.concat(now["limits"], limit(now["after"], now["gap"]))).otherwise(now["limits"]).alias("limits"))

    start = F.struct((F.col("gap") - F.coalesce("sum", F.lit(0))).alias("gap"), F.coalesce("top", "after").alias("after"),
                     F.col("gap").alias("most"), F.concat("limits", limit(F.col("after"), F.col("gap"))).alias("limits"))
    nothing = F.array().cast("array<struct<rank: double, size: bigint>>")
    return state.join(taken, "name").join(singly, "name", "left").select(
        "name", F.aggregate(F.coalesce("singly", nothing), start, add).alias("now")).select(
        "name", "now.gap", "now.after", "now.limits")


def draw_units(units: DataFrame) -> DataFrame:
    """Per source, the ``limits`` within which units are taken, and the rank of one more unit (``closing``).

    ``units`` has ``name``, ``rank``, ``size`` and ``part``, the words wanted for it.
    """
    state = settle(units.groupBy("name").agg(F.sum("part").alias("gap")).select(
        "name", "gap", F.lit(-1.0).alias("after"), F.array().cast(LIMITS).alias("limits")), "state")
    while True:
        drawn = settle(draw_on(units, state), "drawn")
        if drawn.isEmpty():
            break
        state = settle(drawn.unionByName(state.join(drawn, "name", "left_anti")), "state")
    # whole documents leave a gap; the shortest one left is taken if going beyond the target by it comes nearer
    left = units.join(state, "name").where(~within(F.col("limits"), F.col("rank"), F.col("size")) & (F.col("size") < 2 * F.col("gap")))
    closing = left.groupBy("name").agg(F.min_by("rank", F.struct("size", "rank")).alias("closing"))
    return state.join(closing, "name", "left").select("name", "limits", "closing")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_copies: float = 2,
                preference: str | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (both its source's) and ``mix_copies``.

    ``preference`` names a column of positive numbers: within a source, a document of twice the preference is taken twice as
    often, up to ``most_copies``.  Use few distinct values, such as quality grades; null and values below 0.001 count as
    0.001.  Without it all words of a source are equally likely.

    The draw depends on ``doc_id`` and ``seed`` alone, so reruns agree, and rows of one ``doc_id`` are drawn together.  Documents
    without words get the certain copies only.  No documents give no rows.
    """
    liking = F.lit(1.0)
    if preference:
        liking = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.001))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    measured = docs.withColumns({"mix_size": word_count(F.col("text")), "mix_name": source_name(F.col("source")),
                                 "mix_liking": liking, "mix_draw": draw})
    sized = settle(measured.select("source", F.col("mix_name").alias("name"), F.col("mix_liking").alias("liking"),
                                   F.col("mix_draw").alias("draw"), F.col("mix_size").alias("size")), "sizes")
    targets = source_targets(sized, weights, share, most_copies)
    rates = settle(rates_of(sized, targets, most_copies), "rates")
    ranked = sized.join(rates, ["name", "liking"]).where("size > 0 and chance > 0").withColumn(
        "rank", pareto_rank(F.col("draw"), F.col("chance")))
    units = settle(ranked.groupBy("name", "draw", "rank").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("chance")).alias("part"), F.count("*").alias("rows")), "units")
    decisions = settle(
        targets.join(rates, "name", "left").join(draw_units(units), "name", "left"), "decisions").select(
        F.col("name").alias("mix_name"), F.coalesce("liking", F.lit(1.0)).alias("mix_liking"), "certain", "chance", "limits",
        "closing", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    # rows of one id fit together or not at all
    shared = settle(units.where("rows > 1").select(
        F.col("name").alias("mix_name"), F.col("draw").alias("mix_draw"), F.col("rank").alias("mix_rank"),
        F.col("size").alias("mix_shared")), "shared")

    rank = F.col("mix_rank")
    taken = within(F.col("limits"), rank, F.coalesce("mix_shared", "mix_size")) | (rank == F.col("closing"))
    drawn = (F.col("mix_size") > 0) & (F.col("chance") > 0) & taken
    copies = F.coalesce("certain", F.lit(0)) + F.coalesce(drawn, F.lit(False)).cast("int")
    mixed = measured.join(decisions, ["mix_name", "mix_liking"], "left").withColumn(
        "mix_rank", pareto_rank(F.col("mix_draw"), F.col("chance"))).join(
        shared, ["mix_name", "mix_draw", "mix_rank"], "left").withColumn("mix_copies", copies)
    return mixed.select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_copies")
