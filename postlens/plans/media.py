"""Media reports and jobs over the raw posts of accepted crawls.

The shuffle key of every per-crawl step is ``crawl_id``; per-crawl counts are
aggregated map-side first, so a crawl holding a large share of all posts only
sends its partial counts through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.times import upload_date
from postlens.jobs.outputs import OutputLayout
from postlens.operators import media as MD
from postlens.operators.runs import raw_date_text
from postlens.plans import posts as P
from postlens.sinks.writers import append_new

ITEM_COLUMNS = ["snapshot_path", "line_no", "elem_pos", "item_pos", "crawl_id", "platform", "post_id", "type",
                "media_id", "url", "thumbnail_url", "duration"]
DEFAULT_AS_OF = dt.date(2024, 7, 1)
#: Lines per ordering bucket when numbering a crawl's items.
LINES_PER_BUCKET = 2048


def items_of_posts(crawl_posts: DataFrame) -> DataFrame:
    """Raw posts of supported platforms with their ``items`` array, ``post_id`` and ``upload_date``."""
    posts = MD.with_items(crawl_posts.where(F.col("platform").isin(*P.PLATFORMS)))
    return posts.withColumn("upload_date", upload_date(raw_date_text(F.col("post"), F.col("platform"))))


def posts_with_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_of_posts(P.crawl_posts(spark, base_dir))


CONTEXT = ["snapshot_path", "line_no", "elem_pos", "crawl_id", "snapshot_id", "platform", "competitor", "brand",
           "category", "publish_time", "upload_date"]


def item_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media items with their post's crawl context (internal wide form)."""
    return MD.explode_items(posts_with_items(spark, base_dir), CONTEXT)


def media_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every media item of every raw post of an accepted crawl, one row per URL."""
    return item_rows(spark, base_dir).select(*ITEM_COLUMNS)


def classify_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos and photos among each Facebook post's attachments."""
    posts = P.crawl_posts(spark, base_dir, "facebook")
    c = MD.classify_facebook_attachments(F.col("post"))
    return posts.select("snapshot_path", "line_no", "elem_pos", c.alias("c")).select(
        "snapshot_path", "line_no", "elem_pos", "c.video_count", "c.image_count", "c.has_video", "c.has_image",
        "c.first_image_url", "c.media_urls")


def validate_media_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl: valid and invalid media URLs (valid means starting with 'http') for videos and images."""
    items = media_items(spark, base_dir)
    valid = F.coalesce(F.col("url").startswith("http"), F.lit(False))
    video = F.col("type") == F.lit("video")
    return (items.groupBy("crawl_id").agg(
        F.count_if(video & valid).alias("valid_videos"), F.count_if(video & ~valid).alias("invalid_videos"),
        F.count_if(~video & valid).alias("valid_images"), F.count_if(~video & ~valid).alias("invalid_images"))
        .withColumn("is_valid", (F.col("invalid_videos") == 0) & (F.col("invalid_images") == 0)))


def media_download_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One download request per media item with id, dated storage path, extension and limits."""
    items = item_rows(spark, base_dir)
    ext = MD.file_extension(F.col("url"), F.col("type"))
    base = MD.dated_path(F.lit("media"), F.col("platform"), F.col("competitor"), F.col("brand"), F.col("category"),
                         F.col("upload_date"))
    return items.select(
        "snapshot_path", "line_no", "elem_pos", "item_pos",
        F.concat_ws("_", MD.unknown_if_null(F.col("crawl_id")), MD.unknown_if_null(F.col("post_id")),
                    MD.unknown_if_null(F.col("media_id")), F.col("type")).alias("request_id"),
        "media_id", "type", "url", ext.alias("extension"),
        F.concat(base, F.col("type"), F.lit("s/"), MD.unknown_if_null(F.col("media_id")), ext).alias("storage_path"),
        F.lit(3).alias("max_retries"), F.lit(60).alias("timeout_seconds"), F.lit(100).alias("max_size_mb"),
        F.lit("normal").alias("priority"))


def media_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted crawl with a supported platform: posts, posts with media, items by type."""
    return summary_from(posts_with_items(spark, base_dir), P.crawls(spark, base_dir))


def summary_from(posts: DataFrame, crawls: DataFrame) -> DataFrame:

    def n(*types):
        return F.size(F.filter("items", lambda i: i["type"].isin(*types)))

    per_crawl = posts.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.size("items") > 0).alias("posts_with_media"),
        F.sum(F.size("items")).alias("items"), F.sum(n("video")).alias("videos"),
        F.sum(n("image", "thumbnail", "profile_image")).alias("images"),
        F.sum(n("thumbnail")).alias("thumbnails"), F.sum(n("banner_image")).alias("banners"))
    crawls = crawls.where(F.col("platform").isin(*P.PLATFORMS)).select("crawl_id")
    out = crawls.join(per_crawl, "crawl_id", "left")
    return out.select("crawl_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                    ("posts", "posts_with_media", "items", "videos", "images", "thumbnails",
                                     "banners")])


def _plan_columns(summary: DataFrame, crawls: DataFrame, as_of: dt.date) -> DataFrame:
    day = as_of.strftime("%Y-%m-%d")
    joined = summary.where(F.col("items") > 0).join(crawls, "crawl_id")
    return joined.select(
        "*",
        MD.batch_priority(F.col("videos"), F.col("items")).alias("priority"),
        MD.batch_timeout(F.col("items")).alias("timeout_seconds"),
        F.least(F.lit(10), F.col("items")).cast("bigint").alias("parallel_downloads"),
        MD.dated_path(F.lit("batch_media"), F.col("platform"), F.col("competitor"), F.col("brand"),
                      F.col("category"), F.lit(day)).alias("base_path"))


def media_batch_plan(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per crawl with media: download priority, timeout, parallelism and base storage path."""
    crawls = P.crawls(spark, base_dir).select("crawl_id", "platform", "competitor", "brand", "category")
    return _plan_columns(media_batch_summary(spark, base_dir), crawls, as_of).select(
        "crawl_id", "priority", "timeout_seconds", "parallel_downloads", "base_path")


def _ordered_list(value, *order):
    """``collect_list`` in a given order: sort structs of (order..., value) and keep the values."""
    return F.transform(F.array_sort(F.collect_list(F.struct(*order, value.alias("v")))), lambda s: s["v"])


def media_batch_manifest(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One media batch event per crawl with media: items in order, counts by type and the batch plan."""
    crawls = P.crawls(spark, base_dir)
    posts = posts_with_items(spark, base_dir)
    return manifest_from(summary_from(posts, crawls), crawls, MD.explode_items(posts, CONTEXT), as_of)


def media_manifest_parts(spark: SparkSession, base_dir: str, max_items: int = 100, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Media batch events of at most ``max_items`` items each, so that no event grows with its crawl.

    Every item first gets its number within the crawl, by counting in buckets of lines.  An event then gathers only the items of its
    own part.  Joined in the order of ``part``, the events of a crawl hold exactly the items of ``media_batch_manifest``.
    """
    crawls = P.crawls(spark, base_dir)
    posts = posts_with_items(spark, base_dir)
    numbered = MD.sequence_within(MD.explode_items(posts, CONTEXT), ["crawl_id"], ["line_no", "elem_pos", "item_pos"],
                                  F.floor(F.col("line_no") / LINES_PER_BUCKET))
    items = numbered.withColumn("part", F.ceil(F.col("seq") / max_items).cast("int"))
    events = manifest_from(summary_from(posts, crawls), crawls, items, as_of, parts=max_items)
    return events.select("crawl_id", "part", "parts", "event_id", "event_type", F.size("media_ids").cast("bigint").alias("items"), "media_ids",
                         *COUNTED, "priority", "timeout_seconds", "payload")


def _of_type(name: str):
    return lambda item: item["type"] == F.lit(name)


#: Columns that count an event's items by type.
COUNTED = ["videos", "images", "thumbnails", "profile_images", "banner_images"]


def manifest_from(summary: DataFrame, crawls: DataFrame, items: DataFrame, as_of: dt.date, parts: int | None = None) -> DataFrame:
    """One event per crawl with media; with ``parts``, one per ``part`` of that many items."""
    keys = ["crawl_id"] if parts is None else ["crawl_id", "part"]
    crawls = crawls.select("crawl_id", "snapshot_id", "platform", "competitor", "brand", "category")
    plan = _plan_columns(summary, crawls, as_of)
    order = (F.col("line_no"), F.col("elem_pos"), F.col("item_pos"))
    item_struct = F.struct("media_id", "type", "url", "thumbnail_url", "duration", "post_id")
    types = ("video", "image", "thumbnail", "profile_image", "banner_image")

    def n(t):
        return F.count_if(F.col("type") == F.lit(t)).cast("bigint")

    per_crawl = items.groupBy(*keys).agg(
        _ordered_list(item_struct, *order).alias("all_items"),
        n("video").alias("videos"), n("image").alias("images"), n("thumbnail").alias("thumbnails"),
        n("profile_image").alias("profile_images"), n("banner_image").alias("banner_images"))
    joined = plan.join(per_crawl.withColumnRenamed("videos", "type_videos")
                       .withColumnRenamed("images", "type_images")
                       .withColumnRenamed("thumbnails", "type_thumbnails"), "crawl_id")
    event_id = F.concat_ws("_", "crawl_id", "snapshot_id", F.lit("batch_media"), *keys[1:])
    total = [] if parts is None else [F.ceil(F.col("items") / parts).cast("int").alias("parts")]
    payload = F.to_json(F.struct(
        event_id.alias("event_id"), F.lit("batch-media-download-requested").alias("event_type"),
        F.struct("crawl_id", "snapshot_id", "platform", "competitor", "brand", "category").alias("context"),
        F.struct(F.col("items").alias("total_items"), F.col("type_videos").alias("videos"),
                 F.col("type_images").alias("images"), F.col("type_thumbnails").alias("thumbnails"),
                 "profile_images", "banner_images", "posts", "posts_with_media").alias("summary"),
        F.col("all_items").alias("items"),
        F.struct(*(F.filter("all_items", _of_type(t)).alias(t) for t in types)).alias("items_by_type"),
        F.struct("priority", "timeout_seconds", "parallel_downloads", "base_path").alias("plan"),
        *([F.struct("part", *total).alias("part")] if total else [])))
    return joined.select(
        *keys, *total, event_id.alias("event_id"), F.lit("batch-media-download-requested").alias("event_type"),
        F.transform("all_items", lambda i: i["media_id"]).alias("media_ids"), F.col("type_videos").alias("videos"), F.col("type_images").alias("images"),
        F.col("type_thumbnails").alias("thumbnails"), "profile_images", "banner_images", "priority",
        "timeout_seconds", payload.alias("payload"))


def media_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each crawl's media bucketed into videos, images, thumbnails, profile images and banners."""
    items = media_items(spark, base_dir).withColumn("media_group", MD.media_group(F.col("type")))
    return items.groupBy("crawl_id", "media_group").agg(
        F.count(F.lit(1)).alias("items"),
        _ordered_list(F.col("url"), F.col("line_no"), F.col("elem_pos"), F.col("item_pos")).alias("urls"))


def media_processing_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Facebook crawl: classified video and image URLs and the posts holding them."""
    posts = P.crawl_posts(spark, base_dir, "facebook")
    c = posts.select("crawl_id", "line_no", "elem_pos", MD.classify_facebook_attachments(F.col("post")).alias("c"))
    def usable(a):
        return F.filter(a, lambda u: u.isNotNull() & (u != F.lit("")))

    per_crawl = c.groupBy("crawl_id").agg(
        F.sum("c.video_count").alias("video_count"), F.sum("c.image_count").alias("image_count"),
        F.flatten(_ordered_list(usable(F.col("c.video_urls")), F.col("line_no"), F.col("elem_pos"))).alias("video_urls"),
        F.flatten(_ordered_list(usable(F.col("c.image_urls")), F.col("line_no"), F.col("elem_pos"))).alias("image_urls"),
        F.count_if(F.col("c.video_count") + F.col("c.image_count") > 0).alias("posts_with_media"))
    return per_crawl.where(F.col("video_count") + F.col("image_count") > 0).select(
        "crawl_id", F.col("video_count").cast("bigint"), F.col("image_count").cast("bigint"), "video_urls",
        "image_urls", F.col("posts_with_media").cast("bigint"))


TRACKING_COLUMNS = ["snapshot_path", "line_no", "elem_pos", "item_pos", "media_id", "media_url", "post_id",
                    "crawl_id", "status", "media_type", "platform", "competitor", "brand", "category",
                    "detection_timestamp", "retry_count", "attachment_id", "priority", "processing_queue"]


def tracked_media_from(items: DataFrame) -> DataFrame:
    def ok(c):
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))

    kept = items.where(ok("crawl_id") & ok("post_id") & ok("url") & ok("platform") & ok("competitor"))
    return kept.select(
        "snapshot_path", "line_no", "elem_pos", "item_pos",
        MD.tracking_media_id(F.col("crawl_id"), F.col("post_id"), F.col("type"), F.col("url")).alias("media_id"),
        F.col("url").alias("media_url"), "post_id", "crawl_id", F.lit("detected").alias("status"),
        F.col("type").alias("media_type"), "platform", "competitor", "brand", "category",
        F.col("publish_time").alias("detection_timestamp"), F.lit(0).cast("bigint").alias("retry_count"),
        F.col("media_id").alias("attachment_id"), F.lit("medium").alias("priority"),
        F.concat(F.col("platform"), F.lit("_media_processing")).alias("processing_queue"))


def track_detected_media(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Track detected media: stable media ids, status 'detected' and routing, appended to the tracking table.

    The table lies in ``output_dir`` (default: a folder of this input below the checkpoint folder).  Items
    tracked before are not added again.
    """
    from postlens.jobs.media_batch import TRACKING_KEY
    from postlens.plans.runs import default_output

    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "tracking")
    rows = tracked_media_from(item_rows(spark, base_dir)).checkpoint()
    append_new(rows.withColumn("detection_day", F.to_date("detection_timestamp")), out.media_tracking, TRACKING_KEY,
               partition_cols=["detection_day"])
    return rows


def media_work_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items numbered per crawl and category in input order, with priority and expected size."""
    items = item_rows(spark, base_dir).where(F.col("type") != F.lit("banner_image"))
    category = (F.when(F.col("type") == F.lit("video"), F.lit("video"))
                .when(F.col("type").isin("image", "thumbnail"), F.lit("image"))
                .otherwise(F.lit("profile")))
    items = items.withColumn("category", category)
    numbered = MD.sequence_within(items, ["crawl_id", "category"], ["line_no", "elem_pos", "item_pos"],
                                  F.floor(F.col("line_no") / LINES_PER_BUCKET))
    seconds = F.when(F.col("duration") > 0, F.col("duration")).otherwise(F.lit(30.0))
    return numbered.select(
        "snapshot_path", "line_no", "elem_pos", "item_pos", "crawl_id", "category", "seq",
        F.when(F.col("type") == F.lit("video"), F.lit("high")).otherwise(F.lit("normal")).alias("priority"),
        F.when(F.col("type") == F.lit("video"), seconds * 1.0).otherwise(F.lit(0.5)).alias("expected_size_mb"))


def _platform_items(spark: SparkSession, base_dir: str, platform: str) -> DataFrame:
    posts = items_of_posts(P.crawl_posts(spark, base_dir, platform))
    return MD.explode_items(posts, CONTEXT).select(*ITEM_COLUMNS)


def facebook_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media of Facebook posts: attachment videos and images, page logos and featured images."""
    return _platform_items(spark, base_dir, "facebook")


def tiktok_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media of TikTok posts: the video, its cover thumbnail and the author avatar."""
    return _platform_items(spark, base_dir, "tiktok")


def youtube_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media of YouTube videos: the video, its thumbnail, the channel avatar and banner."""
    return _platform_items(spark, base_dir, "youtube")
