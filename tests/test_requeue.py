"""Which downloads are requested again.  The crawl and the downloader's reports are made up for the test."""

import datetime as dt
import json

from crawl_data import message, video, write_tables
from postlens.plans.requeue import requeue_media
from postlens.plans.tracking import tracked_media


def test_failed_and_stuck_media_are_requested_once(spark, tmp_path):
    lines = [("p/A", i, video(str(i % 5), 1)) for i in range(6)]  # one video twice
    folder = write_tables(spark, str(tmp_path / "in"), [message(1, "A", "tiktok", "p/A", 1)], lines)
    failed, spent, stuck, busy, done = sorted(r["media_id"] for r in tracked_media(spark, folder).where("media_type = 'video'").collect())
    now = dt.datetime(2024, 7, 1)
    reports = [(failed, "failed", 90), *((spent, "failed", 90 - i) for i in range(3)), (stuck, "processing", 30), (busy, "processing", 29),
               (done, "failed", 50), (done, "completed", 40)]
    rows = [(f"u{i}", media_id, status, now - dt.timedelta(minutes=ago), i, None, None) for i, (media_id, status, ago) in enumerate(reports)]
    spark.createDataFrame(rows, "update_id string, media_id string, status string, ts timestamp, seq long, error_message string, "
                                "processing_metadata struct<file_size: long, storage_path: string>").write.parquet(f"{folder}/media_status_updates.parquet")
    for _ in range(2):
        found = requeue_media(spark, folder, str(tmp_path / "out")).collect()
        assert sorted((r["media_id"], r["reason"], r["retry_count"], r["action"]) for r in found) == [
            (failed, "failed", 1, "retry"), (spent, "failed", 3, "give_up"), (stuck, "stalled", 0, "retry")]
        event, = spark.read.parquet(str(tmp_path / "out/outbox")).collect()
        assert [item["media_id"] for item in json.loads(event["value"])["data"]["items"]] == [failed, stuck]
