"""Replays, deduplication by arrival and split media events.  All crawls and posts are made up for the test."""

import datetime as dt
import json

from crawl_data import message, video, write_tables
from postlens.plans import media
from postlens.streaming.arrivals import stored_posts, stream_ingest_dedup


def test_posts_belong_to_the_first_announcement(spark, tmp_path):
    """Crawl C comes last but was announced first; A is announced again, earlier and for another platform, which frees its posts."""
    messages = [message(1, "A", "tiktok", "p/a", 3), message(2, "B", "tiktok", "p/b", 5), message(2, "B", "tiktok", "p/b", 5),
                message(3, "A", "instagram", "p/a", 2), message(4, "C", "tiktok", "p/c", 1)]
    lines = [("p/a", 1, video("5", 1)), ("p/b", 1, video("5", 1)), ("p/b", 2, video("5", 1)), ("p/b", 3, video("6", 1)), ("p/b", 4, video("", 1)),
             ("p/c", 1, video("6", 1)), ("p/c", 2, video("1", 1)), ("p/c", 3, video(None, 1))]
    folder = write_tables(spark, str(tmp_path / "in"), messages, lines)
    expected = [("A", "instagram", 0, 0, 0, 0), ("B", "tiktok", 4, 3, 3, 0), ("C", "tiktok", 3, 2, 2, 0)]
    for files in (1, 1, 9):  # one message at a time, a restart without news, all at once
        found = stream_ingest_dedup(spark, folder, str(tmp_path / f"out{files}"), max_files_per_trigger=files)
        assert sorted(map(tuple, found.collect())) == expected
    posts = stored_posts(spark, str(tmp_path / "out1/stream"), spark.read.parquet(f"{folder}/loaded_posts.parquet"))
    assert sorted((r["crawl_id"], r["line_no"]) for r in posts.collect()) == [("B", 1), ("B", 2), ("B", 4), ("C", 1), ("C", 3)]


def test_parts_join_to_the_whole_event(spark, tmp_path):
    lines = [("p/A", i * 1500, video(str(i), 1, videoMeta={"coverUrl": f"https://example.com/{i}.jpg"})) for i in range(7)]
    folder = write_tables(spark, str(tmp_path / "in"), [message(1, "A", "tiktok", "p/A", 1), message(2, "B", "tiktok", "p/B", 1)], lines)
    whole, = media.media_batch_manifest(spark, folder).collect()
    parts = media.media_manifest_parts(spark, folder, max_items=3).orderBy("part").collect()
    assert [r["part"] for r in parts] == [*range(1, parts[0]["parts"] + 1)] and len({r["event_id"] for r in parts}) == len(parts) > 2
    assert sum((r["media_ids"] for r in parts), []) == whole["media_ids"]
    assert {r["items"] for r in parts[:-1]} == {3} and sum(r["items"] for r in parts) == len(whole["media_ids"])
    items = [json.loads(r["payload"])["items"] for r in [whole, *parts]]
    assert sum(items[1:], []) == items[0] and {r["priority"] for r in parts} == {whole["priority"]}
    for kind in media.COUNTED:
        assert sum(r[kind] for r in parts) == whole[kind]
