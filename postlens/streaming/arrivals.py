"""Streaming ingest with deduplication by arrival order.

A post belongs to the crawl that was announced first, whatever batch brings the announcement.  An earlier announcement may come in a
later batch and take over posts, or even change its crawl's platform.  So batches only add what they bring to a store of arrived
posts and announcements; which crawl owns a post is decided when the store is read, from all of them.  Nothing is ever rewritten, and
the result is the same for every way of cutting the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.jsonvals import present
from postlens.jobs.outputs import input_name
from postlens.operators.mapping import by_platform
from postlens.operators.runs import crawl_outcomes
from postlens.plans import posts as P
from postlens.session import checkpoint_dir, work_dir
from postlens.sinks.writers import append_new, read_if_exists
from postlens.sources import messages as M
from postlens.sources.tables import read_table
from postlens.streaming.sources import read_stream

ORDER = ["publish_time", "message_id"]
APPENDED = ["crawl_id", *P.POST_KEY]


def store_arrivals(crawls: DataFrame, lines: DataFrame, lexicon: DataFrame, root: str) -> None:
    """Add the announcements ``crawls`` and their mapped posts to the store at ``root``; what it holds isn't added again."""
    crawls = crawls.checkpoint()
    known = crawls.where(F.col("platform").isin(*P.PLATFORMS))
    # the announcement goes through the mapping as a part of the post's key, so the wide mapped posts take part in no join
    mapped = P.map_platforms(P.crawl_posts_from_crawls(known, lines), lexicon, key_cols=[*P.POST_KEY, *ORDER]).withColumn(
        "post_key", by_platform({p: F.col(key) for p, key in P.POST_KEY_COLUMN.items()}))
    append_new(mapped, f"{root}/posts", [*APPENDED, *ORDER], ["platform"])
    append_new(crawls.select("crawl_id", "platform", *ORDER), f"{root}/crawls", ["crawl_id", *ORDER])


def stored_posts(spark: SparkSession, root: str, loaded: DataFrame) -> DataFrame | None:
    """The posts of the store without duplicates: those not in ``loaded`` that no crawl announced earlier has as well.

    Posts without a key all stay, and so do repeats within the crawl that owns them.
    """
    posts, crawls = (read_if_exists(spark, f"{root}/{name}") for name in ("posts", "crawls"))
    if posts is None or crawls is None:
        return None
    first = crawls.groupBy("crawl_id").agg(F.min(F.struct(*ORDER)).alias("first")).select("crawl_id", "first.*")
    posts = posts.join(first, ["crawl_id", *ORDER], "left_semi")
    keyed = posts.where(present(F.col("post_key")))
    # the smallest announcement per key is an aggregate, so a key that many crawls share isn't gathered in one task
    owners = keyed.groupBy("platform", "post_key").agg(F.min(F.struct(*ORDER, "crawl_id")).alias("owner")).join(
        loaded.select("platform", "post_key"), ["platform", "post_key"], "left_anti").select("platform", "post_key", "owner.crawl_id")
    return keyed.join(owners, ["platform", "post_key", "crawl_id"], "left_semi").unionByName(
        posts.where(~F.coalesce(present(F.col("post_key")), F.lit(False))))


def stream_ingest_dedup(spark: SparkSession, base_dir: str, output_dir: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the crawl messages as a stream and as one batch, both deduplicated by arrival, and compare the added posts per crawl."""
    checkpoint_dir(spark)
    root = output_dir or work_dir(spark, f"arrivals/{input_name(base_dir)}")
    lines, loaded, lexicon = (read_table(spark, base_dir, name) for name in ("snapshot_lines", "loaded_posts", "lexicon"))

    def process(batch: DataFrame, batch_id: int) -> None:
        crawls = M.earliest_per_crawl(M.decode_payloads(M.first_deliveries(batch)).drop("payload"))
        store_arrivals(crawls, lines, lexicon, f"{root}/stream")

    stream = read_stream(spark, base_dir, "crawl_messages", max_files_per_trigger)
    stream.writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint or f"{root}/progress").trigger(availableNow=True).start().awaitTermination()
    crawls = P.crawls(spark, base_dir).checkpoint()
    store_arrivals(crawls, lines, lexicon, f"{root}/batch")

    sides = []
    for side in ("stream", "batch"):
        posts = stored_posts(spark, f"{root}/{side}", loaded)
        posts = posts.select(APPENDED) if posts is not None else spark.createDataFrame(
            [], "crawl_id string, snapshot_path string, line_no long, elem_pos int")
        sides.append(posts.withColumns({s: F.lit(int(s == side)) for s in ("stream", "batch")}))
    per_post = sides[0].unionByName(sides[1]).groupBy(APPENDED).agg(F.sum("stream").alias("stream"), F.sum("batch").alias("batch"))
    added = per_post.groupBy("crawl_id").agg(
        F.sum("stream").alias("stream_rows"), F.sum("batch").alias("batch_rows"),
        F.count_if(F.col("stream") != F.col("batch")).alias("differing_rows"))
    outcomes = crawl_outcomes(crawls, P.crawl_posts_from_crawls(crawls, lines)).select("crawl_id", "platform", "posts_mapped")
    return outcomes.join(added, "crawl_id", "left").fillna(0, ["stream_rows", "batch_rows", "differing_rows"])
