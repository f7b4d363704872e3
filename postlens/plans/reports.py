"""Analytics over the mapped posts of all platforms.

Every report is a grouped aggregation; Spark aggregates partially on the map
side, so a hot competitor or crawl contributes only its partial sums to the
shuffle.  Group keys keep nulls as their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.jsonvals import present
from postlens.plans import posts as P


def _upload_date():
    return F.coalesce(F.col("grouped_date").cast("string"), F.lit("unknown"))


def _mapped(spark, base_dir, columns, with_language=False):
    return P.all_mapped(spark, base_dir, columns, with_language)


def posts_by_upload_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped posts per upload date ('yyyy-MM-dd' or 'unknown') and platform; late posts keep their day."""
    m = _mapped(spark, base_dir, ["platform", "grouped_date"])
    return m.groupBy(_upload_date().alias("upload_date"), "platform").agg(F.count(F.lit(1)).alias("posts"))


def upload_date_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the upload-date grouping."""
    g = posts_by_upload_date(spark, base_dir)
    known = F.col("upload_date") != F.lit("unknown")
    d = F.when(known, F.to_date("upload_date"))
    s = g.agg(
        F.count_distinct("upload_date").alias("groups"),
        F.count_distinct(F.when(known, F.col("upload_date"))).alias("valid_dates"),
        F.coalesce(F.sum(F.when(~known, F.col("posts"))), F.lit(0)).alias("unknown_posts"),
        F.coalesce(F.sum("posts"), F.lit(0)).alias("total_posts"),
        F.min(d).alias("earliest"), F.max(d).alias("latest"),
        *[F.coalesce(F.sum(F.when(F.col("platform") == F.lit(p), F.col("posts"))), F.lit(0)).alias(f"{p}_posts")
          for p in P.PLATFORMS])
    span = F.when(F.col("earliest").isNull(), F.lit(0)).otherwise(F.datediff("latest", "earliest") + 1)
    return s.select(*[F.col(c).cast("bigint") for c in ("groups", "valid_dates", "unknown_posts", "total_posts")],
                    "earliest", "latest", span.cast("bigint").alias("span_days"),
                    *[F.col(f"{p}_posts").cast("bigint") for p in P.PLATFORMS])


def platform_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per platform: posts, first and last post date and mean quality."""
    m = _mapped(spark, base_dir, ["platform", "grouped_date", "data_quality_score"])
    return m.groupBy("platform").agg(F.count(F.lit(1)).alias("posts"), F.min("grouped_date").alias("earliest_date"),
                                     F.max("grouped_date").alias("latest_date"),
                                     F.avg("data_quality_score").alias("avg_quality"))


def _hashtag_size(c="hashtags"):
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c))


def tiktok_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline TikTok figures."""
    t = P.mapped_posts(spark, base_dir, "tiktok", with_language=False)
    return t.agg(F.count(F.lit(1)).alias("total_posts"), F.min("grouped_date").alias("earliest_date"),
                 F.max("grouped_date").alias("latest_date"), F.avg("total_engagement").alias("avg_engagement"),
                 F.avg("play_count").alias("avg_play_count"),
                 F.count_distinct("author_name").alias("unique_authors"),
                 F.count_if(F.col("has_music")).alias("posts_with_music"), F.count_if(F.col("is_ad")).alias("ad_posts"),
                 F.avg("duration_seconds").alias("avg_duration_seconds"),
                 F.avg(_hashtag_size()).alias("avg_hashtag_count"))


def facebook_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline Facebook figures."""
    f = P.mapped_posts(spark, base_dir, "facebook", with_language=False)
    return f.agg(F.count(F.lit(1)).alias("total_posts"), F.min("grouped_date").alias("earliest_date"),
                 F.max("grouped_date").alias("latest_date"), F.avg("total_reactions").alias("avg_total_reactions"),
                 F.avg("likes").alias("avg_likes"), F.avg("comments").alias("avg_comments"),
                 F.avg("shares").alias("avg_shares"), F.count_distinct("page_name").alias("unique_pages"),
                 F.count_if(F.col("page_verified")).alias("verified_pages"),
                 F.avg("text_length").alias("avg_text_length"), F.avg(_hashtag_size()).alias("avg_hashtag_count"))


def youtube_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline YouTube figures."""
    y = P.mapped_posts(spark, base_dir, "youtube", with_language=False)
    return y.agg(F.count(F.lit(1)).alias("total_posts"), F.min("grouped_date").alias("earliest_date"),
                 F.max("grouped_date").alias("latest_date"), F.avg("total_engagement").alias("avg_engagement"),
                 F.avg("view_count").alias("avg_view_count"), F.avg("like_count").alias("avg_like_count"),
                 F.avg("comment_count").alias("avg_comment_count"),
                 F.count_distinct("channel_name").alias("unique_channels"),
                 F.count_if(F.col("channel_verified")).alias("verified_channels"),
                 F.count_if(F.col("is_short")).alias("youtube_shorts"),
                 F.avg("duration_seconds").alias("avg_duration_seconds"),
                 F.avg("title_length").alias("avg_title_length"))


def commerce_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean engagement rate of TikTok commerce accounts by author region and business category."""
    t = P.mapped_posts(spark, base_dir, "tiktok", with_language=False).where(F.col("is_commerce_user"))
    return t.groupBy("author_region", "business_category").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("engagement_rate").alias("avg_engagement_rate"))


def plays_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean TikTok plays by (definition, format) and, separately, by author region."""
    t = P.mapped_posts(spark, base_dir, "tiktok", with_language=False)
    g = t.groupingSets([["video_definition", "video_format"], ["author_region"]],
                       "video_definition", "video_format", "author_region").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("posts"), F.avg("play_count").alias("avg_play_count"))
    segment = F.when(F.col("gid") == F.lit(1), F.lit("format")).otherwise(F.lit("region"))
    return g.select(segment.alias("segment"), "video_definition", "video_format", "author_region", "posts",
                    "avg_play_count")


def top_ads(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """TikTok ads with engagement rate above 0.01, by total engagement descending."""
    t = P.mapped_posts(spark, base_dir, "tiktok", with_language=False)
    out = (t.where(F.col("is_ad") & (F.col("engagement_rate") > 0.01))
           .select("snapshot_path", "line_no", "elem_pos", "video_id", "description", "total_engagement",
                   "engagement_rate")
           .orderBy(F.desc("total_engagement"), "video_id", "snapshot_path", "line_no", "elem_pos"))
    return out.limit(limit) if limit is not None else out


def crawl_audit(spark: SparkSession, base_dir: str, prefix: str = "s_") -> DataFrame:
    """Per platform, over crawls whose id starts with a prefix: rows, post and processing time range, quality."""
    m = _mapped(spark, base_dir, ["platform", "crawl_id", "date_posted", "processed_date", "data_quality_score"])
    return (m.where(F.col("crawl_id").startswith(prefix)).groupBy("platform").agg(
        F.count(F.lit(1)).alias("post_rows"), F.min("date_posted").alias("earliest"),
        F.max("date_posted").alias("latest"), F.min("processed_date").alias("first_processed"),
        F.max("processed_date").alias("last_processed"), F.avg("data_quality_score").alias("avg_quality")))


def competitor_daily_tiktok(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each competitor's TikTok posts per day: posts, plays, mean engagement rate and quality."""
    t = P.mapped_posts(spark, base_dir, "tiktok", with_language=False)
    return t.groupBy("competitor", "grouped_date").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("play_count").alias("total_plays"),
        F.avg("engagement_rate").alias("avg_engagement_rate"), F.avg("data_quality_score").alias("avg_quality"))


def _keyed(c="post_key"):
    return F.when(present(F.col(c)), F.col(c))


def competitor_platform_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competitors compared across platforms: posts, distinct posts, engagement and quality."""
    m = _mapped(spark, base_dir, ["competitor", "platform", "post_key", "engagement", "data_quality_score"])
    return m.groupBy("competitor", "platform").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct(_keyed()).alias("distinct_posts"),
        F.sum("engagement").cast("bigint").alias("total_engagement"),
        F.avg("data_quality_score").alias("avg_quality"))


def top_hashtags_weekly(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The most used hashtags per platform and ISO week of upload (a post counts once per tag)."""
    m = _mapped(spark, base_dir, ["platform", "grouped_date", "hashtags"]).where(F.col("grouped_date").isNotNull())
    tags = m.select("platform", F.to_date(F.date_trunc("week", F.col("grouped_date"))).alias("week_start"),
                    F.explode(F.array_distinct("hashtags")).alias("hashtag")).where(F.col("hashtag") != F.lit(""))
    counts = tags.groupBy("platform", "week_start", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("platform", "week_start").orderBy(F.desc("posts"), "hashtag")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("platform", "week_start", "rank", "hashtag", "posts"))


def sentiment_by_competitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean post sentiment and shares of positive and negative posts per competitor and platform."""
    parts = []
    for platform in ("facebook", "youtube"):
        parts.append(P.mapped_posts(spark, base_dir, platform).select("competitor", "platform", "sentiment_score"))
    m = parts[0].unionByName(parts[1])
    return m.groupBy("competitor", "platform").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment_score").alias("avg_sentiment"),
        (F.count_if(F.col("sentiment_score") > 0) / F.count(F.lit(1))).alias("positive_share"),
        (F.count_if(F.col("sentiment_score") < 0) / F.count(F.lit(1))).alias("negative_share"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per competitor and detected language, with the language's share of the competitor's posts."""
    parts = [P.mapped_posts(spark, base_dir, p).select("competitor", "language") for p in ("facebook", "youtube")]
    m = parts[0].unionByName(parts[1])
    counts = m.groupBy("competitor", "language").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("competitor"))
    return counts.select("competitor", "language", "posts", (F.col("posts") / total).alias("share"))


def post_recrawl_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """For posts seen in several crawls, engagement in the first and the last crawl."""
    m = _mapped(spark, base_dir, ["platform", "post_key", "crawl_id", "crawl_date", "engagement"]).where(
        present(F.col("post_key")))
    per_crawl = m.groupBy("platform", "post_key", "crawl_id", "crawl_date").agg(F.max("engagement").alias("eng"))
    order = F.struct(F.col("crawl_date").isNull(), F.col("crawl_date"), F.col("crawl_id"))
    g = per_crawl.groupBy("platform", "post_key").agg(
        F.count_distinct("crawl_id").alias("crawls"),
        F.min_by(F.struct("crawl_id", "eng"), order).alias("first"),
        F.max_by(F.struct("crawl_id", "eng"), order).alias("last"))
    return g.where(F.col("crawls") >= 2).select(
        "platform", "post_key", "crawls", F.col("first.crawl_id").alias("first_crawl_id"),
        F.col("last.crawl_id").alias("last_crawl_id"), F.col("first.eng").cast("bigint").alias("first_engagement"),
        F.col("last.eng").cast("bigint").alias("last_engagement"),
        (F.col("last.eng") - F.col("first.eng")).cast("bigint").alias("growth"))


def approx_distinct_posts(spark: SparkSession, base_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct posts per competitor, platform and upload month, from mergeable HLL sketches.

    The sketch keeps exact coupons while a group is small, so small counts are
    exact; with ``lg_config_k=16`` the relative standard error of large counts
    is about 0.4%.  Sketches can be stored and unioned across runs.
    """
    m = _mapped(spark, base_dir, ["competitor", "platform", "grouped_date", "post_key"]).where(
        F.col("grouped_date").isNotNull() & present(F.col("post_key")))
    g = m.groupBy("competitor", "platform", F.date_format("grouped_date", "yyyy-MM").alias("month")).agg(
        F.hll_sketch_agg("post_key", lg_config_k).alias("sketch"))
    return g.select("competitor", "platform", "month",
                    F.round(F.hll_sketch_estimate("sketch")).cast("double").alias("approx_posts"))


def engagement_rate_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile engagement rate per platform and competitor."""
    m = _mapped(spark, base_dir, ["platform", "competitor", "engagement_rate"]).where(F.col("platform") != F.lit("facebook"))
    q = F.percentile_approx("engagement_rate", [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("platform", "competitor").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "platform", "competitor", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def audit_date_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date groups checked for bad keys and for posts missing id, platform or date."""
    from postlens.operators.runs import raw_date_text
    from postlens.functions.jsonvals import as_text, member
    from postlens.functions.times import upload_date

    posts = P.supported_posts(spark, base_dir)
    raw = raw_date_text(F.col("post"), F.col("platform"))
    key = F.when(F.col("platform") == F.lit("facebook"), as_text(member(F.col("post"), "post_id"))).otherwise(
        as_text(member(F.col("post"), "id")))
    rows = posts.select(upload_date(raw).alias("upload_date"), key.alias("k"), "platform", raw.alias("raw"))
    g = rows.groupBy("upload_date").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(~present(F.col("k"))).alias("missing_id"),
        F.count_if(~present(F.col("platform"))).alias("missing_platform"),
        F.count_if(~present(F.col("raw"))).alias("missing_date"))
    bad = ~((F.col("upload_date") == F.lit("unknown")) | (F.col("upload_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
                                                          & F.try_to_date("upload_date", "yyyy-MM-dd").isNotNull()))
    return g.select("upload_date", "posts", bad.alias("bad_key"), "missing_id", "missing_platform", "missing_date")
