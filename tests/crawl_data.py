"""Made-up crawls and posts for tests."""

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

DAY = dt.datetime(2024, 5, 1)


def message(number, crawl, platform, path, hours, **context):
    data = {"crawl_id": crawl, "snapshot_id": "s", "gcs_path": path, "platform": platform, "competitor": "c", "brand": "b",
            "category": "k"} | context
    text = json.dumps({"event_type": "x", "timestamp": "2024-05-01T00:00:00Z", "source": "t", "data": data})
    return (f"m{number}", DAY + dt.timedelta(hours=hours), "sub", 1, base64.b64encode(text.encode()).decode())


def video(post_id, day, **members):
    return json.dumps({"id": post_id, "text": "hello", "createTimeISO": f"2024-04-{day:02d}T10:00:00Z", "playCount": 5,
                       "authorMeta": {"name": "a"}, "webVideoUrl": f"https://example.com/{post_id}"} | members)


def write_tables(spark, folder, messages, lines, loaded=(("1", "tiktok", None, DAY),), history=()):
    """The input tables of a folder; every message is a file of its own."""
    for row in messages:
        frame = spark.createDataFrame([row], "message_id string, publish_time timestamp, subscription string, "
                                             "delivery_attempt int, data string")
        frame.withColumn("attributes", F.array().cast("array<struct<key:string,value:string>>")).coalesce(1).write.mode(
            "append").parquet(f"{folder}/crawl_messages.parquet")
    for name, rows, schema in (
            ("snapshot_lines", lines, "snapshot_path string, line_no long, line string"),
            ("loaded_posts", loaded, "post_key string, platform string, crawl_id string, loaded_at timestamp"),
            ("lexicon", [("good", "en", 0.5, 0.5)], "word string, lang string, polarity double, subjectivity double"),
            ("run_history", history, "event_id string, crawl_id string, event_type string, event_timestamp timestamp, "
                                     "processing_duration_seconds long, post_count long, media_count long, success boolean, error_message string")):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
