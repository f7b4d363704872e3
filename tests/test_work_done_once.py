"""Costly steps of the jobs run once per message or post.  The crawls and posts are made up for the test."""

import re

import pytest

from crawl_data import message, video, write_tables
from postlens.plans import posts, runs, spec_files


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One crawl with posts of several days; its first message can't be used."""
    bad = message(1, "A", "tiktok", None, 1)
    lines = [("p/a", day, video(str(day), day, videoMeta={"coverUrl": f"https://example.com/{day}.jpg"})) for day in range(1, 9)]
    return write_tables(spark, str(tmp_path_factory.mktemp("once") / "in"), [bad, message(2, "A", "tiktok", "p/a", 2)], lines)


def plan(spark, frame):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        return frame._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_a_message_is_parsed_once(spark, folder):
    crawls = posts.crawls(spark, folder)
    assert [(r["crawl_id"], r["message_id"], r["gcs_path"]) for r in crawls.collect()] == [("A", "m2", "p/a")]
    assert plan(spark, crawls).count("parseJson") == 1


def test_crawls_are_decoded_before_their_posts_are_read(spark, folder, tmp_path, monkeypatch):
    used = []
    attach = posts.crawl_posts_from_crawls
    monkeypatch.setattr(posts, "crawl_posts_from_crawls", lambda crawls, lines: used.append(crawls) or attach(crawls, lines))
    assert spec_files.ingest_from_spec_files(spark, folder, output_dir=str(tmp_path)).count() == 8
    assert [plan(spark, crawls).count("parseJson") for crawls in used] == [0]


def test_days_of_a_month_are_archived_by_one_task(spark, folder, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert runs.write_archive(spark, folder, str(tmp_path)).count() == 8
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [file.name for file in tmp_path.rglob("*.txt")]
    assert len(files) == 8 and len({re.match(r"part-\d+", name)[0] for name in files}) == 1
