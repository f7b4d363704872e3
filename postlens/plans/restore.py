"""Restoring the post tables from the archive."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.jobs.outputs import OutputLayout
from postlens.operators.mapping import CONTEXT_COLUMNS
from postlens.plans import posts as P
from postlens.plans.runs import default_output, write_archive
from postlens.sinks import archive as A
from postlens.sinks import tables as T
from postlens.sinks.writers import read_if_exists


def archived_schema(spark: SparkSession, platform: str) -> StructType:
    """The columns that a platform's spec gives mapped posts, with their types."""
    context = ", ".join(f"{c} {'timestamp' if c == 'crawl_date' else 'string'}" for c in CONTEXT_COLUMNS)
    posts = spark.createDataFrame([], f"snapshot_path string, line_no long, elem_pos int, {context}, text string").select(
        "*", F.parse_json("text").alias("post"))
    lexicon = spark.createDataFrame([], "word string, lang string, polarity double")
    return P.map_platform(posts, platform, lexicon).schema


def restore_tables(spark: SparkSession, archive: str, out: OutputLayout) -> None:
    """Append every archived post that isn't there yet to its platform's table below ``out``; nothing but the archive is read."""

    def restore(platform: str) -> None:
        mapped = A.read_archive(spark, archive, platform, archived_schema(spark, platform))
        if mapped is not None:
            T.append_posts(T.flatten_for_table(mapped, platform), platform, out.post_table(T.table_name(platform)))

    with ThreadPoolExecutor(max_workers=len(P.PLATFORMS)) as pool:  # the platforms have tables of their own
        list(pool.map(restore, P.PLATFORMS))


def rebuild_from_archive(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Archive the posts of ``base_dir``, rebuild the post tables from that archive alone, and sum them up per crawl."""
    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "restore")
    write_archive(spark, base_dir, out.root)
    restore_tables(spark, out.archive, out)
    parts = []
    for platform in P.PLATFORMS:
        table = read_if_exists(spark, out.post_table(T.table_name(platform)))
        if table is None:
            continue
        posted = F.col("published_at" if platform == "youtube" else "date_posted")
        text = F.col("post_content" if platform == "facebook" else "description")
        engagement = F.col("total_reactions" if platform == "facebook" else "total_engagement")
        tags = F.size("hashtags") if "hashtags" in table.columns else F.lit(0)
        parts.append(table.select(
            "crawl_id", "platform", "competitor", posted.alias("posted"), engagement.alias("engagement"), "brand", "data_quality_score",
            F.greatest(tags, F.lit(0)).alias("tags"), F.coalesce(F.char_length(text), F.lit(0)).alias("chars")))
    rows = parts[0] if parts else spark.createDataFrame(
        [], "crawl_id string, platform string, competitor string, posted timestamp, engagement long, brand string, "
            "data_quality_score double, tags int, chars int")
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("crawl_id").agg(
        *(F.first(c).alias(c) for c in ("platform", "competitor", "brand")), F.count("*").alias("posts"), F.min("posted").alias("first_posted"),
        F.max("posted").alias("last_posted"), F.sum("engagement").alias("engagement"), F.sum("tags").alias("hashtags"),
        F.sum("chars").alias("text_chars"), F.avg("data_quality_score").alias("avg_quality"))
