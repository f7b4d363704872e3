"""Media processing state as a fold of an append-only log of status updates.

Parquet tables cannot be updated in place, so status reports are kept as an
event log and folded per ``media_id`` with order-insensitive aggregates:
every field takes its value from the latest update (by ``ts``, then ``seq``)
that sets it, and retries count distinct failed ``update_id`` values, so
replayed reports and any arrival order give the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["media_id", "status", "detection_timestamp", "processing_start_timestamp",
                 "processing_end_timestamp", "last_status_update", "retry_count", "error_message", "file_size",
                 "storage_path"]


def update_order() -> Column:
    return F.struct("ts", "seq", "update_id")


def fold_updates(updates: DataFrame) -> DataFrame:
    """Per ``media_id``: the state the updates establish (aggregated map-side first)."""
    order = update_order()
    status = F.col("status")
    failed = status == F.lit("failed")
    meta = F.col("processing_metadata")
    return updates.groupBy("media_id").agg(
        F.max_by("status", order).alias("u_status"),
        F.max("ts").alias("u_last"),
        F.max(F.when(status == F.lit("processing"), F.col("ts"))).alias("u_start"),
        F.max(F.when(status.isin("completed", "failed"), F.col("ts"))).alias("u_end"),
        F.count_distinct(F.when(failed, F.col("update_id"))).alias("u_retries"),
        F.max_by("error_message", F.when(failed & F.col("error_message").isNotNull(), order)).alias("u_error"),
        F.max_by(F.struct(meta["file_size"].alias("file_size"), meta["storage_path"].alias("storage_path")),
                 F.when(meta.isNotNull(), order)).alias("u_meta"))


def apply_updates(tracked: DataFrame, folded: DataFrame) -> DataFrame:
    """Current state of each tracked media id (``media_id, detection_timestamp``); untracked updates vanish."""
    j = tracked.join(folded, "media_id", "left")
    return j.select(
        "media_id", F.coalesce(F.col("u_status"), F.lit("detected")).alias("status"), "detection_timestamp",
        F.col("u_start").alias("processing_start_timestamp"), F.col("u_end").alias("processing_end_timestamp"),
        F.coalesce(F.col("u_last"), F.col("detection_timestamp")).alias("last_status_update"),
        F.coalesce(F.col("u_retries"), F.lit(0)).cast("bigint").alias("retry_count"),
        F.col("u_error").alias("error_message"), F.col("u_meta.file_size").alias("file_size"),
        F.col("u_meta.storage_path").alias("storage_path"))


def duration_seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def processing_stats(state: DataFrame, as_of: Column, hours_back: int = 24, platform: str | None = None,
                     competitor: str | None = None) -> DataFrame:
    """Per platform and status over a detection window: media, mean processing seconds, retried, media types."""
    rows = state.where(F.col("detection_timestamp") >= as_of - F.make_dt_interval(F.lit(0), F.lit(hours_back)))
    if platform is not None:
        rows = rows.where(F.col("platform") == F.lit(platform))
    if competitor is not None:
        rows = rows.where(F.col("competitor") == F.lit(competitor))
    both = F.col("processing_start_timestamp").isNotNull() & F.col("processing_end_timestamp").isNotNull()
    secs = duration_seconds_between(F.col("processing_start_timestamp"), F.col("processing_end_timestamp"))
    return rows.groupBy("platform", "status").agg(
        F.count(F.lit(1)).alias("media"), F.avg(F.when(both, secs)).alias("avg_duration_seconds"),
        F.count_if(F.col("retry_count") > 0).alias("retried"),
        F.count_distinct("media_type").alias("media_types"))


def rollup_stats(stats: DataFrame) -> DataFrame:
    """Roll platform/status stats up by status and overall with a media-weighted mean duration.

    The overall row is a global aggregate, so it exists (with zero counts)
    even when the window holds no media.
    """
    usable = F.col("avg_duration_seconds").isNotNull() & (F.col("avg_duration_seconds") != 0)
    aggs = [F.coalesce(F.sum("media"), F.lit(0)).cast("bigint").alias("media"),
            F.coalesce(F.sum("retried"), F.lit(0)).cast("bigint").alias("retried"),
            F.sum(F.when(usable, F.col("avg_duration_seconds") * F.col("media"))).alias("w"),
            F.sum(F.when(usable, F.col("media"))).alias("n")]
    avg = F.when(F.col("n") > 0, F.col("w") / F.col("n")).otherwise(F.lit(0.0))
    by_status = stats.groupBy("status").agg(*aggs).select(F.lit("status").alias("level"), "status", "media",
                                                          "retried", avg.alias("avg_duration_seconds"))
    overall = stats.agg(*aggs).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("status"),
                                      "media", "retried", avg.alias("avg_duration_seconds"))
    return by_status.unionByName(overall)
