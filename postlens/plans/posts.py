"""Posts of accepted crawls, mapped per platform.

These plans read the input folder (``crawl_messages``, ``snapshot_lines``,
``lexicon``) and return the typed post tables most reports start from.  The
join of snapshot posts to their crawl is an equi-join on the snapshot path;
the crawl side is a small dimension that adaptive execution broadcasts once
its size is known, so the large post side is never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.mapping import DEFAULT_AS_OF, by_platform, map_records
from postlens.sources import messages as M
from postlens.sources import snapshots as S
from postlens.sources.tables import read_table
from postlens.specs import get_spec

PLATFORMS = M.SUPPORTED_PLATFORMS
POST_KEY = S.POST_KEY
#: Key column of each platform's posts in the warehouse.
POST_KEY_COLUMN = {"facebook": "post_id", "tiktok": "video_id", "youtube": "video_id"}


def crawls(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.accepted_crawls(read_table(spark, base_dir, "crawl_messages"))


def crawl_posts_from_crawls(crawls: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw posts of snapshot lines joined to the crawl that announced their file.

    Lines are first semi-joined to the crawls' paths, so only lines of these
    crawls are parsed (the crawl side is small and broadcast when its measured
    size allows).
    """
    ctx = crawls.select(
        F.col("gcs_path").alias("snapshot_path"), "crawl_id", "snapshot_id", "platform", "competitor", "brand",
        "category", "crawl_date", "publish_time", "message_id")
    own = lines.join(ctx.select("snapshot_path").distinct(), "snapshot_path", "left_semi")
    return S.raw_posts(own).join(ctx, "snapshot_path")


def crawl_posts_from(messages: DataFrame, lines: DataFrame, platform: str | None = None) -> DataFrame:
    """Raw posts joined to the accepted crawl that announced their snapshot file (optionally one platform's)."""
    crawls = M.accepted_crawls(messages)
    if platform is not None:
        crawls = crawls.where(F.col("platform") == F.lit(platform))
    return crawl_posts_from_crawls(crawls, lines)


def crawl_posts(spark: SparkSession, base_dir: str, platform: str | None = None) -> DataFrame:
    return crawl_posts_from(read_table(spark, base_dir, "crawl_messages"),
                            read_table(spark, base_dir, "snapshot_lines"), platform)


def supported_posts(spark: SparkSession, base_dir: str, platforms: Iterable[str] = PLATFORMS) -> DataFrame:
    """Raw posts of the accepted crawls of some platforms."""
    own = crawls(spark, base_dir).where(F.col("platform").isin(*platforms))
    return crawl_posts_from_crawls(own, read_table(spark, base_dir, "snapshot_lines"))


def map_platform(posts: DataFrame, platform: str, lexicon: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                 keep_scores: bool = False) -> DataFrame:
    """Map the posts of one platform with its spec."""
    spec = get_spec(platform)
    return map_records(posts.where(F.col("platform") == F.lit(platform)), spec, lexicon=lexicon, as_of=as_of,
                       keep_scores=keep_scores)


def map_platforms(posts: DataFrame, lexicon: DataFrame | None = None, **options) -> DataFrame:
    """Map posts of all platforms, each with its platform's spec, into one wide table."""
    return map_records(posts, [get_spec(p) for p in PLATFORMS], lexicon=lexicon, **options)


def mapped_posts(spark: SparkSession, base_dir: str, platform: str, with_language: bool = True,
                 as_of=DEFAULT_AS_OF, keep_scores: bool = False) -> DataFrame:
    lexicon = read_table(spark, base_dir, "lexicon") if with_language else None
    return map_platform(crawl_posts(spark, base_dir, platform), platform, lexicon, as_of, keep_scores)


def all_mapped(spark: SparkSession, base_dir: str, columns: list[str], with_language: bool = False,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mapped posts of all platforms with shared columns, from one pass over the snapshots.

    ``post_key`` (post_id for Facebook, video_id otherwise) and ``engagement``
    (total_reactions for Facebook, total_engagement otherwise) are derived so
    cross-platform reports need no per-platform code.
    """
    lexicon = read_table(spark, base_dir, "lexicon") if with_language else None
    m = map_platforms(supported_posts(spark, base_dir), lexicon, as_of=as_of)
    m = (m.withColumn("post_key", by_platform({p: F.col(key) for p, key in POST_KEY_COLUMN.items()}))
         .withColumn("engagement", F.coalesce("total_reactions", "total_engagement")))
    return m.select(*[F.col(c) if c in m.columns else F.lit(None).alias(c) for c in columns])


def _ordered(df: DataFrame, first: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


FACEBOOK_COLUMNS = ["snapshot_path", "line_no", "elem_pos", "id", "crawl_id", "platform", "competitor",
                    "processed_date", "data_quality_score", "post_id", "post_content", "hashtags", "date_posted",
                    "grouped_date", "likes", "total_reactions", "media_count", "has_video", "has_image",
                    "text_length", "language", "sentiment_score"]
TIKTOK_COLUMNS = ["snapshot_path", "line_no", "elem_pos", "id", "crawl_id", "platform", "competitor",
                  "processed_date", "data_quality_score", "video_id", "video_url", "description", "hashtags",
                  "date_posted", "grouped_date", "play_count", "digg_count", "comment_count", "share_count",
                  "total_engagement", "engagement_rate", "has_music", "video_aspect_ratio", "hashtag_count"]
YOUTUBE_COLUMNS = ["snapshot_path", "line_no", "elem_pos", "id", "crawl_id", "platform", "competitor",
                   "processed_date", "data_quality_score", "video_id", "title", "published_at", "grouped_date",
                   "view_count", "like_count", "comment_count", "total_engagement", "engagement_rate",
                   "duration_seconds", "is_short", "title_length", "language", "sentiment_score", "date_posted"]


def normalize_facebook(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed Facebook post table: every Facebook post of every accepted crawl, mapped and enriched."""
    return _ordered(mapped_posts(spark, base_dir, "facebook", True, as_of), FACEBOOK_COLUMNS)


def normalize_tiktok(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed TikTok post table."""
    return _ordered(mapped_posts(spark, base_dir, "tiktok", False, as_of), TIKTOK_COLUMNS)


def normalize_youtube(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed YouTube video table."""
    return _ordered(mapped_posts(spark, base_dir, "youtube", True, as_of), YOUTUBE_COLUMNS)


def decode_ingestion_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded crawl messages, one per message id, with a reject reason for unusable ones."""
    return M.decode_ingestion_events(read_table(spark, base_dir, "crawl_messages"))


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post objects of every snapshot line, as JSON text."""
    return S.read_snapshots(read_table(spark, base_dir, "snapshot_lines"))


def read_inline_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts carried inside the crawl messages themselves."""
    return M.read_inline_posts(read_table(spark, base_dir, "crawl_messages")).select(
        "crawl_id", "elem_pos", "platform", F.to_json("post").alias("post"))


def attach_crawl_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posts stamped with the context of the crawl that announced their snapshot, and their table id."""
    from postlens.functions.jsonvals import as_text, member

    posts = crawl_posts(spark, base_dir)
    key = F.when(F.col("platform") == F.lit("facebook"), as_text(member(F.col("post"), "post_id"))).otherwise(
        as_text(member(F.col("post"), "id")))
    return posts.select(
        *POST_KEY, F.concat(F.coalesce(key, F.lit("")), F.lit("_"), F.col("crawl_id")).alias("id"), "crawl_id",
        "snapshot_id", "platform", "competitor", "brand", "category", "crawl_date",
        F.to_json("post").alias("post"))


def flatten_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped posts of every platform in the flat table form: scalar and string-array columns only,
    versions and score at top level, YouTube without the duplicate date_posted."""
    from postlens.sinks.tables import flatten_for_table

    mapped = map_platforms(supported_posts(spark, base_dir), read_table(spark, base_dir, "lexicon"))
    posted = F.col("date_posted")
    flat = flatten_for_table(mapped, "facebook").withColumn("post_day", F.to_date(posted))
    return flat.withColumn("date_posted", F.when(F.col("platform") != F.lit("youtube"), posted))
