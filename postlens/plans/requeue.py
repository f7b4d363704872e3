"""Requesting media again whose download failed or got stuck."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.jobs.media_batch import MANIFEST_TOPIC
from postlens.jobs.outputs import OutputLayout
from postlens.operators.mapping import DEFAULT_AS_OF, _as_of_literal
from postlens.operators.runs import envelope, outbox_rows
from postlens.plans.runs import default_output
from postlens.plans.tracking import media_state_detail
from postlens.sinks.writers import append_new


def requeue_media(spark: SparkSession, base_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF, threshold_minutes: int = 30,
                  max_retries: int = 3) -> DataFrame:
    """Media that failed, or have been in processing for ``threshold_minutes``, each with what to do: retry, or give up after ``max_retries``.

    The media to retry are requested by one event per crawl in the outbox.  The same request isn't written twice.  No state changes here:
    that is up to the reports of the downloader.
    """
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "requeue")
    now = _as_of_literal(as_of)
    stuck = F.timestamp_diff("MINUTE", F.col("processing_start_timestamp"), now) >= threshold_minutes
    reason = F.when(F.col("status") == F.lit("failed"), F.lit("failed")).when((F.col("status") == F.lit("processing")) & stuck, F.lit("stalled"))
    action = F.when(F.col("retry_count") < max_retries, F.lit("retry")).otherwise(F.lit("give_up"))
    media = media_state_detail(spark, base_dir).withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "media_id", "crawl_id", "platform", "media_type", "media_url", "reason", F.col("retry_count").cast("bigint").alias("retry_count"),
        action.alias("action")).checkpoint()

    item = F.struct("media_id", F.col("media_type").alias("type"), F.col("media_url").alias("url"), "reason", "retry_count")
    requests = media.where(F.col("action") == F.lit("retry")).groupBy("crawl_id", "platform").agg(F.array_sort(F.collect_list(item)).alias("items"))
    kind = F.lit("batch-media-download-requested")
    events = requests.select("crawl_id", "platform", kind.alias("event_type"), F.lit(MANIFEST_TOPIC).alias("topic"), envelope(
        kind, F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.struct("crawl_id", "items")).alias("payload"))
    append_new(outbox_rows(events), out.outbox, ["key", "event_type", "value"], partition_cols=["topic"])
    return media
