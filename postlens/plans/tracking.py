"""Current media state and the monitoring queries over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import tracking as TR
from postlens.operators.mapping import DEFAULT_AS_OF, _as_of_literal
from postlens.plans.media import item_rows, tracked_media_from
from postlens.sources.tables import read_table

DETAIL = ["platform", "competitor", "crawl_id", "post_id", "media_url", "media_type"]


def tracked_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tracked media id: the first tracking row by snapshot position."""
    t = tracked_media_from(item_rows(spark, base_dir))
    order = F.struct("snapshot_path", "line_no", "elem_pos", "item_pos")
    first = F.min_by(F.struct("detection_timestamp", *DETAIL), order)
    return t.groupBy("media_id").agg(first.alias("t")).select("media_id", "t.*")


def media_state(spark: SparkSession, base_dir: str, tracked: DataFrame | None = None) -> DataFrame:
    tracked = tracked if tracked is not None else tracked_media(spark, base_dir)
    folded = TR.fold_updates(read_table(spark, base_dir, "media_status_updates"))
    return TR.apply_updates(tracked.select("media_id", "detection_timestamp"), folded)


def apply_media_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tracked media item's current processing state, folded from the status log."""
    return media_state(spark, base_dir).select(*TR.STATE_COLUMNS)


def media_state_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    tracked = tracked_media(spark, base_dir)
    state = media_state(spark, base_dir, tracked)
    return state.join(tracked.select("media_id", *DETAIL), "media_id")


def media_processing_stats(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours_back: int = 24,
                           platform: str | None = None, competitor: str | None = None) -> DataFrame:
    """Per platform and status: tracked media and mean processing time over a detection window."""
    return TR.processing_stats(media_state_detail(spark, base_dir), _as_of_literal(as_of), hours_back, platform,
                               competitor)


def media_stats_rollup(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours_back: int = 24,
                       platform: str | None = None, competitor: str | None = None) -> DataFrame:
    """Processing statistics rolled up by status and overall."""
    return TR.rollup_stats(media_processing_stats(spark, base_dir, as_of, hours_back, platform, competitor))


def stalled_media(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, threshold_minutes: int = 30) -> DataFrame:
    """Media in processing for at least ``threshold_minutes`` whole minutes, longest first."""
    s = media_state_detail(spark, base_dir)
    minutes = F.timestamp_diff("MINUTE", F.col("processing_start_timestamp"), _as_of_literal(as_of))
    return (s.where((F.col("status") == F.lit("processing")) & F.col("processing_start_timestamp").isNotNull())
            .withColumn("stalled_minutes", minutes)
            .where(F.col("stalled_minutes") >= F.lit(threshold_minutes))
            .select("media_id", "media_url", "post_id", "crawl_id", "platform", "competitor",
                    "processing_start_timestamp", "stalled_minutes", "retry_count", "error_message")
            .orderBy(F.desc("stalled_minutes"), "media_id"))


def media_by_crawl(spark: SparkSession, base_dir: str, crawl_id: str | None = None) -> DataFrame:
    """All current tracking rows of one crawl (default: the crawl with most tracked media), newest first."""
    s = media_state_detail(spark, base_dir)
    if crawl_id is None:
        top = (s.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), "crawl_id").limit(1).select("crawl_id"))
        rows = s.join(top, "crawl_id", "left_semi")
    else:
        rows = s.where(F.col("crawl_id") == F.lit(crawl_id))
    return (rows.select("media_id", "crawl_id", "post_id", "media_type", "status", "detection_timestamp",
                        "last_status_update", "retry_count")
            .orderBy(F.desc("detection_timestamp"), "media_id"))


def media_backlog_by_competitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per competitor and platform: tracked media by status, retried, and failure rate."""
    s = media_state_detail(spark, base_dir)

    def n(status):
        return F.count_if(F.col("status") == F.lit(status))

    g = s.groupBy("competitor", "platform").agg(
        F.count(F.lit(1)).alias("media"), n("detected").alias("detected"), n("processing").alias("processing"),
        n("completed").alias("completed"), n("failed").alias("failed"),
        F.count_if(F.col("retry_count") > 0).alias("retried"))
    done = F.col("completed") + F.col("failed")
    return g.withColumn("failure_rate", F.when(done > 0, F.col("failed") / done))
