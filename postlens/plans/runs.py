"""Processing runs: the ingest and media jobs, their sinks, run summaries and run-log queries.

Job outputs go under ``output_dir``; by default a folder named after the input
folder inside the session's checkpoint folder (a shared file system on a
cluster), so repeated runs over the same input reuse -- and, being
idempotent, do not duplicate -- the same sink tables.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.jobs.ingest import ingest_all, _iso
from postlens.jobs.media_batch import MANIFEST_TOPIC, media_batch_all
from postlens.jobs.outputs import OutputLayout, input_name
from postlens.operators import runs as R
from postlens.operators.mapping import DEFAULT_AS_OF
from postlens.plans import media as PM
from postlens.plans import posts as P
from postlens.session import work_dir
from postlens.sinks import archive as A
from postlens.sinks import tables as T
from postlens.sinks.writers import append_new, read_if_exists
from postlens.sources.tables import read_table


def default_output(spark: SparkSession, base_dir: str, job: str) -> OutputLayout:
    return OutputLayout(work_dir(spark, f"{job}/{input_name(base_dir)}"))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per processed crawl: posts read, mapped and set aside, archive files and records, rows, media, outcome."""
    return R.crawl_outcomes(P.crawls(spark, base_dir), P.crawl_posts(spark, base_dir)).select(*R.SUMMARY_COLUMNS)


def ingest_crawls(spark: SparkSession, base_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF,
                  dedup: bool = False) -> DataFrame:
    """Batch ingest of every announced crawl into archive, post tables, run log, outbox and media tracking."""
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "ingest")
    return ingest_all(spark, read_table(spark, base_dir, "crawl_messages"),
                      read_table(spark, base_dir, "snapshot_lines"), read_table(spark, base_dir, "loaded_posts"),
                      read_table(spark, base_dir, "lexicon"), out, as_of, dedup)


def media_batch_job(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Media of every crawl: tracking rows appended and one manifest event per crawl with media."""
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "media")
    return media_batch_all(spark, read_table(spark, base_dir, "crawl_messages"),
                           read_table(spark, base_dir, "snapshot_lines"), out, as_of)


def write_archive(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Archive mapped posts as JSON Lines by context and upload day; report records per crawl and day."""
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "archive")
    posts = P.crawl_posts(spark, base_dir).checkpoint()
    lexicon = read_table(spark, base_dir, "lexicon")
    with ThreadPoolExecutor(max_workers=len(P.PLATFORMS)) as pool:  # the platforms have folders of their own
        list(pool.map(lambda platform: A.write_archive(P.map_platform(posts, platform, lexicon), out.archive, platform), P.PLATFORMS))
    return A.read_archive_counts(spark, out.archive).select(
        "crawl_id", "platform", "competitor", "brand", "category", "year", "month", "day", "records")


def write_post_tables(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                      dedup: bool = False) -> DataFrame:
    """Append flattened mapped posts to one table per platform; report how many of them each table holds.

    With ``dedup``, posts whose key is already loaded, or in the table from another input, are left out, and also from the report.
    """
    from postlens.operators import dedup as D

    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "new_tables" if dedup else "tables")
    posts = P.crawl_posts(spark, base_dir).checkpoint()
    lexicon = read_table(spark, base_dir, "lexicon")
    loaded = read_table(spark, base_dir, "loaded_posts").select("platform", "post_key")
    results = []
    for platform in P.PLATFORMS:
        rows = T.flatten_for_table(P.map_platform(posts, platform, lexicon), platform)
        path = out.post_table(T.table_name(platform))
        if dedup:
            key = P.POST_KEY_COLUMN[platform]
            stored, table = loaded, read_if_exists(spark, path)
            if table is not None:
                # rows of this input don't count, so that a repeated run finds the same posts new
                own = rows.select(*(F.col(c).alias(f"own_{c}") for c in T.ROW_KEY)).distinct()
                same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in T.ROW_KEY))
                stored = loaded.unionByName(table.join(own, same, "left_anti").select("platform", F.col(key).alias("post_key")))
            rows = D.drop_stored(rows.withColumn("post_key", F.col(key)), stored).drop("post_key")
        rows = rows.checkpoint()
        T.append_posts(rows, platform, path)
        table = read_if_exists(spark, path)
        if table is not None:
            mine = table.join(rows.select(*T.ROW_KEY).distinct(), T.ROW_KEY, "left_semi")
            results.append(mine.agg(F.count(F.lit(1)).alias("rows_inserted"))
                           .select(F.lit(T.table_name(platform)).alias("table_name"), "rows_inserted"))
    out_df = spark.createDataFrame([], "table_name string, rows_inserted bigint")
    for r in results:
        out_df = out_df.unionByName(r)
    return out_df.where(F.col("rows_inserted") > 0)


def write_run_log(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append one run-log row per processed crawl (stable event ids, so re-runs add nothing)."""
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "runlog")
    started = time.time()
    summary = run_summary(spark, base_dir).checkpoint()
    elapsed = int(time.time() - started)
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()).cast("timestamp")
    rows = R.run_log_rows(summary, now, F.lit(elapsed)).withColumn("log_day", F.to_date("event_timestamp"))
    append_new(rows, out.run_log, ["event_id"], partition_cols=["log_day"])
    log = spark.read.parquet(out.run_log)
    return log.join(summary.select("crawl_id"), "crawl_id", "left_semi").select(
        "event_id", "crawl_id", "event_type", "event_timestamp", "processing_duration_seconds", "post_count",
        "media_count", "success", "error_message")


def lifecycle_events(spark: SparkSession, base_dir: str, prefix: str = "events", output_dir: str | None = None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed, failed and table-insertion events per processed crawl, written to the outbox."""
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "events")
    events = R.lifecycle_events(run_summary(spark, base_dir), F.lit(_iso(as_of)), prefix).checkpoint()
    append_new(R.outbox_rows(events), out.outbox, ["key", "event_type"], partition_cols=["topic"])
    return events.select("crawl_id", "event_type", "topic", "post_count", "error", "payload", "payload_bytes")


def write_outbox(spark: SparkSession, base_dir: str, prefix: str = "events", output_dir: str | None = None,
                 as_of=DEFAULT_AS_OF, media_topic: str = MANIFEST_TOPIC) -> DataFrame:
    """Every outbound event of a run (lifecycle and media manifests) as outbox messages, written by topic."""
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "outbox")
    lifecycle = R.lifecycle_events(run_summary(spark, base_dir), F.lit(_iso(as_of)), prefix)
    crawls = P.crawls(spark, base_dir)
    manifests = PM.media_batch_manifest(spark, base_dir, as_of.date() if hasattr(as_of, "date") else as_of)
    media_events = manifests.join(crawls.select("crawl_id", "platform"), "crawl_id").select(
        "crawl_id", "platform", "event_type", F.lit(media_topic).alias("topic"),
        R.envelope(F.col("event_type"), F.lit(_iso(as_of)), F.parse_json("payload")).alias("payload"))
    rows = R.outbox_rows(lifecycle.select("crawl_id", "platform", "event_type", "topic", "payload")
                         .unionByName(media_events)).checkpoint()
    append_new(rows, out.outbox, ["key", "event_type"], partition_cols=["topic"])
    return rows


def archive_manifest(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dry run of the archive: path and records per crawl and upload day, with crawl totals."""
    from postlens.operators.media import unknown_if_null
    from postlens.sinks.archive import date_parts

    m = P.all_mapped(spark, base_dir, ["crawl_id", "platform", "competitor", "brand", "category", "grouped_date"])
    up = F.coalesce(F.col("grouped_date").cast("string"), F.lit("unknown"))
    g = m.groupBy("crawl_id", "platform", "competitor", "brand", "category", up.alias("upload_date")).agg(
        F.count(F.lit(1)).alias("records"))
    y, mo, d = date_parts(F.col("upload_date"))
    ctx = [unknown_if_null(F.col(c)) for c in ("platform", "competitor", "brand", "category")]
    path = F.concat(F.lit("raw_data/platform="), ctx[0], F.lit("/competitor="), ctx[1], F.lit("/brand="), ctx[2],
                    F.lit("/category="), ctx[3], F.lit("/year="), y, F.lit("/month="), mo, F.lit("/day="), d,
                    F.lit("/"))
    stamp = as_of.strftime("%Y%m%d_%H%M%S") if hasattr(as_of, "strftime") else "00000000_000000"
    stem = F.concat_ws("_", F.lit("processed_posts"), *ctx, F.lit(stamp), F.col("crawl_id"))
    from pyspark.sql import Window

    w = Window.partitionBy("crawl_id")
    return g.select("crawl_id", "upload_date", path.alias("path"), "records",
                    F.count(F.lit(1)).over(w).alias("crawl_files"), F.sum("records").over(w).alias("crawl_records"),
                    stem.alias("file_stem"))


def layout_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column layout and partitioning of each platform table, taken from the mapped tables' schemas."""
    lexicon = read_table(spark, base_dir, "lexicon")
    rows = []
    for platform in P.PLATFORMS:
        posts = P.crawl_posts(spark, base_dir, platform)
        schema = T.flatten_for_table(P.map_platform(posts, platform, lexicon), platform).schema
        names = [f for f in schema.fields if f.name not in ("snapshot_path", "line_no", "elem_pos", "post_day")]
        part = T.partition_column([f.name for f in names])
        for i, f in enumerate(names, start=1):
            rows.append((T.table_name(platform), i, f.name, f.dataType.simpleString(), part))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, "
                                       "partition_by string")


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per platform: success and error rate, processing time, throughput and quality of past runs, with alerts."""
    runs = read_table(spark, base_dir, "run_history").where(F.col("event_type") == F.lit("data_processing"))
    crawls = P.crawls(spark, base_dir).select("crawl_id", F.col("platform").alias("crawl_platform"))
    j = runs.join(crawls, "crawl_id", "left").withColumn(
        "platform", F.coalesce(F.col("crawl_platform"), F.lit("unknown")))
    usable = (F.col("post_count").isNotNull() & F.col("processing_duration_seconds").isNotNull()
              & (F.col("processing_duration_seconds") > 0))
    g = j.groupBy("platform").agg(
        F.count(F.lit(1)).alias("runs"), (F.count_if(~F.col("success")) / F.count(F.lit(1))).alias("error_rate"),
        F.avg("processing_duration_seconds").alias("avg_duration_seconds"),
        F.sum(F.when(usable, F.col("post_count"))).alias("p"),
        F.sum(F.when(usable, F.col("processing_duration_seconds"))).alias("d"))
    quality = P.all_mapped(spark, base_dir, ["platform", "data_quality_score"]).groupBy("platform").agg(
        F.avg("data_quality_score").alias("avg_quality"))
    out = g.join(quality, "platform", "left")
    return out.select(
        "platform", "runs", "error_rate", "avg_duration_seconds",
        F.when(F.coalesce(F.col("d"), F.lit(0)) > 0, F.col("p") / F.col("d")).alias("throughput"), "avg_quality",
        (F.col("error_rate") > 0.05).alias("alert_errors"),
        F.coalesce(F.col("avg_duration_seconds") > 300, F.lit(False)).alias("alert_slow"),
        F.coalesce(F.col("avg_quality") < 0.3, F.lit(False)).alias("alert_quality"))


def latest_run_log(spark: SparkSession, base_dir: str, n: int = 20, crawl_id: str | None = None,
                   event_type: str | None = None) -> DataFrame:
    """The newest run-log rows, optionally for one crawl or event type."""
    log = read_table(spark, base_dir, "run_history")
    if crawl_id is not None:
        log = log.where(F.col("crawl_id") == F.lit(crawl_id))
    if event_type is not None:
        log = log.where(F.col("event_type") == F.lit(event_type))
    return (log.orderBy(F.desc("event_timestamp"), "event_id").limit(n)
            .select("event_id", "crawl_id", "event_type", "event_timestamp", "post_count", "success",
                    "error_message"))


#: The newest 20 run-log rows (DuckDB SQL over the ``run_history`` table), as ``latest_run_log`` returns them.
LATEST_RUN_LOG_SQL = """
SELECT event_id, crawl_id, event_type, event_timestamp, post_count, success, error_message
FROM run_history
ORDER BY event_timestamp DESC, event_id ASC
LIMIT 20
"""
