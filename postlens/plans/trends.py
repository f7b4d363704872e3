"""How competitors and their accounts develop: weekly engagement, followers and posts that stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.jsonvals import present
from postlens.operators.dedup import STATE_ORDER
from postlens.operators.mapping import by_platform
from postlens.plans import posts as P
from postlens.session import checkpoint_dir

FOLLOWERS = {"facebook": "page_followers", "tiktok": "author_follower_count", "youtube": "channel_subscriber_count"}
#: Ranges of values per doubling; a range spans about one percent of its values.
RANGES_PER_DOUBLING = 64


def current_posts(spark: SparkSession, base_dir: str, columns: list[str], with_language: bool = False) -> DataFrame:
    """``platform``, ``post_key`` and ``columns`` of each post's newest crawled copy, the one that the post state keeps."""
    needed = {"platform", "post_key", *STATE_ORDER[1:], *columns}
    mapped = P.all_mapped(spark, base_dir, sorted(needed), with_language).withColumn(
        "crawl_date_known", F.col("crawl_date").isNotNull())
    return mapped.where(present(F.col("post_key"))).groupBy("platform", "post_key").agg(
        F.max_by(F.struct(*columns), F.struct(*STATE_ORDER)).alias("copy")).select("platform", "post_key", "copy.*")


def weekly_competitor_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, engagement, share of the platform's engagement, change on the week before and mean sentiment.

    One row per platform, competitor and week of upload (named by its Monday).  Posts without an upload date are left out.
    """
    posts = current_posts(spark, base_dir, ["competitor", "grouped_date", "engagement", "sentiment_score"], with_language=True)
    sentiment = F.when(F.col("platform") != "tiktok", F.col("sentiment_score"))
    weeks = posts.where("grouped_date is not null").groupBy(
        "platform", "competitor", F.to_date(F.date_trunc("week", "grouped_date")).alias("week_start")).agg(
        F.count("*").alias("posts"), F.coalesce(F.sum("engagement"), F.lit(0)).cast("bigint").alias("engagement"),
        F.avg(sentiment).alias("avg_sentiment"))
    of_all = F.sum("engagement").over(Window.partitionBy("platform", "week_start"))
    own = Window.partitionBy("platform", "competitor").orderBy("week_start")
    follows = F.lag("week_start").over(own) == F.date_sub("week_start", 7)
    previous = F.when(follows, F.lag("engagement").over(own)).otherwise(F.lit(0).cast("bigint"))
    return weeks.withColumn("previous_engagement", previous).select(
        "platform", "competitor", "week_start", "posts", "engagement",
        F.when(of_all != 0, F.col("engagement") / of_all).alias("engagement_share"), "previous_engagement",
        (F.col("engagement") - F.col("previous_engagement")).alias("engagement_change"), "avg_sentiment")


def follower_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's followers in every crawl that shows them, and the change since the account's crawl before.

    Counts that are missing or not positive are unreadable ones and are ignored.
    """
    mapped = P.all_mapped(spark, base_dir, ["platform", "crawl_id", "crawl_date", "competitor", "user_profile_id", "channel_id",
                                            *FOLLOWERS.values()])
    account = F.when(F.col("platform") == "youtube", F.col("channel_id")).otherwise(F.col("user_profile_id"))
    count = by_platform({platform: F.col(column) for platform, column in FOLLOWERS.items()})
    crawls = mapped.withColumn("account_id", account).withColumn("followers", count.cast("bigint")).where(
        present(F.col("account_id")) & (F.col("followers") > 0)).groupBy("platform", "account_id", "crawl_id").agg(
        F.max("competitor").alias("competitor"), F.max("crawl_date").alias("crawl_date"), F.max("followers").alias("followers"))
    before = F.lag("followers").over(
        Window.partitionBy("platform", "account_id").orderBy(F.col("crawl_date").asc_nulls_last(), "crawl_id"))
    return crawls.withColumn("previous_followers", before).select(
        "platform", "account_id", "crawl_id", "competitor", "followers", "previous_followers",
        (F.col("followers") - F.col("previous_followers")).alias("change"))


def value_range(value: Column) -> Column:
    """A number for the range that holds ``value``; larger values never have a smaller number."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * RANGES_PER_DOUBLING)


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and the exact ``median`` of its whole-number ``value``.

    The range that holds the middle is found from counts per range, then the middle within it, so that no
    task has to hold or sort all values of a large group.
    """
    values = rows.groupBy(group, value_range(F.col(value)).alias("range"), F.col(value).alias("value")).agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(group).orderBy("range")
    ranges = values.groupBy(group, "range").agg(F.sum("n").alias("held")).select(
        group, "range", "held", (F.sum("held").over(in_order) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy(group)).alias("total"))
    # places of the two middle values, which are the same one if the number of values is odd
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = ranges.withColumn("low", low).withColumn("high", high).where("before < high and before + held >= low")
    last = F.col("before") + F.sum("n").over(Window.partitionBy(group, "range").orderBy("value"))
    placed = values.join(middle.drop("held", "total"), [group, "range"]).withColumn("last", last).withColumn(
        "first", F.col("last") - F.col("n") + 1)
    times = sum(F.col(place).between(F.col("first"), F.col("last")).cast("int") for place in ("low", "high"))
    return placed.groupBy(group).agg((F.sum(F.col("value") * times) / 2).alias("median"))


def breakout_posts(spark: SparkSession, base_dir: str, min_ratio: float = 10) -> DataFrame:
    """Posts with at least ``min_ratio`` times the median engagement of their competitor on that platform, ranked."""
    checkpoint_dir(spark)
    posts = current_posts(spark, base_dir, ["competitor", "crawl_id", "engagement"]).where("engagement is not null").select(
        "*", F.struct("platform", "competitor").alias("owner")).checkpoint()  # a struct equals another one with the same nulls
    found = posts.join(exact_medians(posts, "owner", "engagement"), "owner").where(
        (F.col("median") > 0) & (F.col("engagement") >= min_ratio * F.col("median"))).withColumn(
        "range", value_range(F.col("engagement")))
    # ranks within a range, after all posts of higher ranges
    above = Window.partitionBy("owner").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    higher = found.groupBy("owner", "range").count().select(
        "owner", "range", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("higher"))
    within = F.row_number().over(Window.partitionBy("owner", "range").orderBy(F.desc("engagement"), "post_key"))
    return found.withColumn("within", within).join(higher, ["owner", "range"]).select(
        "platform", "post_key", "competitor", "crawl_id", F.col("engagement").cast("bigint").alias("engagement"),
        F.col("median").alias("median_engagement"), (F.col("engagement") / F.col("median")).alias("ratio"),
        (F.col("higher") + F.col("within")).cast("int").alias("rank"))
