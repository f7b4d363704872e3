"""Files follow the days of the posts, not the crawls or tasks that bring them.  The crawls and posts are made up for the test."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crawl_data import message, video, write_tables
from postlens.plans import posts, runs
from postlens.sources.tables import read_table
from postlens.streaming import arrivals

CRAWLS = 6


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Crawls that all found posts of the same two days."""
    messages = [message(i, f"C{i}", "tiktok", f"p/{i}", i) for i in range(CRAWLS)]
    lines = [(f"p/{i}", day, video(f"{i}-{day}", day)) for i in range(CRAWLS) for day in (1, 2)]
    return write_tables(spark, str(tmp_path_factory.mktemp("days") / "in"), messages, lines)


def test_crawls_share_the_archive_folder_of_a_day(spark, folder, tmp_path):
    for _ in range(2):
        days = runs.write_archive(spark, folder, str(tmp_path)).collect()
        assert sorted((r["crawl_id"], r["day"], r["records"]) for r in days) == [(f"C{i}", day, 1) for i in range(CRAWLS) for day in ("01", "02")]
        assert len(list(tmp_path.rglob("*.txt"))) == 2


def test_a_day_of_a_post_table_is_one_file(spark, folder, tmp_path):
    for _ in range(2):
        assert [r["rows_inserted"] for r in runs.write_post_tables(spark, folder, str(tmp_path)).collect()] == [2 * CRAWLS]
        assert len(list(Path(tmp_path, "tables/tiktok_posts").rglob("*.parquet"))) == 2


def test_posts_are_searched_for_fields_of_their_platform_only(spark):
    raw = spark.createDataFrame([("p", 1, 0, "C", "tiktok", video("1", 1))],
                                "snapshot_path string, line_no long, elem_pos int, crawl_id string, platform string, text string")
    mapped = posts.map_platforms(raw.select("*", F.parse_json("text").alias("post")))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = mapped._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    reads = re.findall(r"(\S+) try_variant_get\(post#\d+, \$\.playCount,", plan)
    assert reads and set(reads) == {"THEN"}, re.findall(r".{60}playCount.{20}", plan)[:3]
    assert mapped.first()["play_count"] == 5


def test_arriving_posts_are_joined_before_they_are_mapped_only(spark, folder, monkeypatch):
    written = []
    monkeypatch.setattr(arrivals, "append_new", lambda rows, *_: written.append(rows))
    arrivals.store_arrivals(posts.crawls(spark, folder), read_table(spark, folder, "snapshot_lines"), read_table(spark, folder, "lexicon"), "unused")
    plan = written[0]._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") == 2  # lines of announced files, and their crawls
