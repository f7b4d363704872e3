"""Per-crawl outcomes of a processing run and the events that announce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.times import upload_date
from postlens.operators.media import media_item_array, unknown_if_null
from postlens.sources.messages import SUPPORTED_PLATFORMS

SUMMARY_COLUMNS = ["crawl_id", "platform", "posts_read", "posts_mapped", "posts_quarantined", "archive_files",
                   "archive_records", "rows_inserted", "media_items", "success", "error"]
EVENT_SOURCE = "postlens"
EVENT_VERSION = "1.0"


def raw_date_text(post: Column, platform: Column) -> Column:
    from postlens.functions.jsonvals import as_text, member

    return (F.when(platform == F.lit("facebook"), as_text(member(post, "date_posted")))
            .when(platform == F.lit("tiktok"), as_text(member(post, "createTimeISO")))
            .when(platform == F.lit("youtube"), as_text(member(post, "date"))))


def crawl_outcomes(crawls: DataFrame, crawl_posts: DataFrame) -> DataFrame:
    """Run summary per crawl from the crawl table and its raw posts (any platform).

    Per-crawl counts are partial aggregates, so the hot crawl contributes a
    handful of rows per task to the shuffle, not its posts.
    """
    supported = F.col("platform").isin(*SUPPORTED_PLATFORMS)
    per_post = crawl_posts.select(
        "crawl_id",
        F.when(supported, upload_date(raw_date_text(F.col("post"), F.col("platform")))).alias("upload_date"),
        F.when(supported, F.size(media_item_array(F.col("post"), F.col("platform")))).alias("n_items"))
    agg = per_post.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("posts_read"), F.count_distinct("upload_date").alias("files"),
        F.sum("n_items").alias("items"))
    j = crawls.select("crawl_id", "platform").join(agg, "crawl_id", "left")
    read = F.coalesce(F.col("posts_read"), F.lit(0))
    error = (F.when(F.col("platform").isNull(), F.lit("no_platform"))
             .when(~F.col("platform").isin(*SUPPORTED_PLATFORMS), F.lit("unknown_platform"))
             .when(read == 0, F.lit("no_posts")))
    ok = error.isNull()
    mapped = F.when(ok, read).otherwise(F.lit(0))
    return j.select(
        "crawl_id", "platform", read.cast("bigint").alias("posts_read"), mapped.cast("bigint").alias("posts_mapped"),
        (read - mapped).cast("bigint").alias("posts_quarantined"),
        F.when(ok, F.coalesce(F.col("files"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("archive_files"),
        mapped.cast("bigint").alias("archive_records"), mapped.cast("bigint").alias("rows_inserted"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("media_items"),
        ok.alias("success"), error.alias("error"))


def envelope(event_type: Column, timestamp: Column, data: Column) -> Column:
    """``{event_type, timestamp, source, version, data}`` as JSON text."""
    return F.to_json(F.struct(event_type.alias("event_type"), timestamp.alias("timestamp"),
                              F.lit(EVENT_SOURCE).alias("source"), F.lit(EVENT_VERSION).alias("version"),
                              data.alias("data")))


def lifecycle_events(summary: DataFrame, timestamp: Column, prefix: str = "events") -> DataFrame:
    """Completed and table-insertion events for successful crawls, a failed event for the others."""
    ok = summary.where(F.col("success"))
    bad = summary.where(~F.col("success"))
    completed = ok.select("crawl_id", "platform", F.lit("data-processing-completed").alias("event_type"),
                          F.col("posts_mapped").alias("post_count"), F.lit(None).cast("string").alias("error"),
                          F.struct("crawl_id", F.col("posts_mapped").alias("post_count"), "archive_files",
                                   "archive_records", "rows_inserted", "media_items").alias("data"))
    inserted = ok.select("crawl_id", "platform", F.lit("bigquery-insertion-completed").alias("event_type"),
                         F.col("rows_inserted").alias("post_count"), F.lit(None).cast("string").alias("error"),
                         F.struct("crawl_id", F.col("rows_inserted").alias("post_count"),
                                  F.concat(F.col("platform"), F.lit("_posts")).alias("table_name")).alias("data"))
    failed = bad.select("crawl_id", "platform", F.lit("data-processing-failed").alias("event_type"),
                        F.lit(None).cast("bigint").alias("post_count"), F.col("error"),
                        F.struct("crawl_id", F.lit(None).cast("bigint").alias("post_count"),
                                 F.col("error").alias("error_message"), F.lit("validation").alias("error_type"),
                                 F.lit("map_posts").alias("step")).alias("data"))
    events = None
    for part in (completed, inserted, failed):
        p = part.select("crawl_id", "platform", "event_type", "post_count", "error",
                        F.to_json("data").alias("data_json"))
        events = p if events is None else events.unionByName(p)
    payload = envelope(F.col("event_type"), timestamp, F.parse_json("data_json"))
    return events.select(
        "crawl_id", "event_type", F.concat(F.lit(prefix + "-"), F.col("event_type")).alias("topic"),
        F.col("post_count").cast("bigint").alias("post_count"), "error", payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), "platform")


def outbox_rows(events: DataFrame) -> DataFrame:
    """Outbox messages from events (``crawl_id, platform, event_type, topic, payload``)."""
    attrs = F.array(F.struct(F.lit("crawl_id").alias("key"), F.col("crawl_id").alias("value")),
                    F.struct(F.lit("platform").alias("key"), unknown_if_null(F.col("platform")).alias("value")),
                    F.struct(F.lit("event_type").alias("key"), F.col("event_type").alias("value")))
    return events.select("topic", "event_type", F.col("crawl_id").alias("key"), F.col("payload").alias("value"),
                         attrs.alias("attributes"), F.octet_length("payload").cast("bigint").alias("payload_bytes"))


def run_log_rows(summary: DataFrame, event_time: Column, duration_seconds: Column) -> DataFrame:
    return summary.select(
        F.concat(F.lit("data_processing_"), F.col("crawl_id")).alias("event_id"), "crawl_id",
        F.lit("data_processing").alias("event_type"), event_time.alias("event_timestamp"),
        duration_seconds.cast("bigint").alias("processing_duration_seconds"),
        F.col("posts_mapped").alias("post_count"), F.col("media_items").alias("media_count"), "success",
        F.col("error").alias("error_message"))
