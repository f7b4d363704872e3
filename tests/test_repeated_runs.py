"""Results depend on the input and the parameters only: not on earlier runs, nor on how a stream is cut into batches."""

import json

import pytest
from pyspark.sql import functions as F

from crawl_data import message, video, write_tables
from postlens.functions.registry import FunctionRegistry, Value
from postlens.operators.mapping import map_records
from postlens.plans import features, media, runs
from postlens.specs import MappingSpec, f

@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two input folders; in the first, a crawl is announced twice, with the earlier message in the later file."""
    made = []
    for name, posts in (("many", [("p/a", 1, video("1", 1)), ("p/a", 2, video("2", 2)), ("p/b", 1, video("1", 1))]),
                        ("one", [("p/b", 1, video("9", 3))])):
        folder = str(tmp_path_factory.mktemp(name))
        messages = [message(1, "A", "tiktok", "p/a", 5), message(2, "B", "tiktok", "p/b", 1), message(3, "A", "instagram", "p/a", 2)]
        write_tables(spark, folder, messages, posts)
        made.append(folder)
    return made


def test_tables_with_and_without_dedup(spark, folders):
    plain = runs.write_post_tables(spark, folders[0]).collect()
    fresh = runs.write_post_tables(spark, folders[0], dedup=True).collect()
    assert [r["rows_inserted"] for r in plain] == [1] and fresh == []


def test_posts_of_another_input_are_not_stored_again(spark, folders, tmp_path):
    out = str(tmp_path / "out")
    later = write_tables(spark, str(tmp_path / "later"), [message(2, "B", "tiktok", "p/b", 1)], [("p/b", 2, video("9", 3)), ("p/b", 3, video("10", 3))])
    for folder in (folders[1], later, folders[1], later):
        assert [r["rows_inserted"] for r in runs.write_post_tables(spark, folder, out, dedup=True).collect()] == [1]


def test_quarantine_and_tracking_tables_grow_once(spark, folders, tmp_path):
    for job, name in ((features.quarantine_posts, "quarantine"), (media.track_detected_media, "media_tracking")):
        out = str(tmp_path / name)
        rows = job(spark, folders[0], out).count()
        job(spark, folders[0], out)
        assert rows > 0 and spark.read.parquet(f"{out}/{name}").count() == rows


def test_media_event_has_an_envelope_and_items_by_type(spark, folders, tmp_path):
    rows = runs.write_outbox(spark, folders[0], output_dir=str(tmp_path), media_topic="media").where("topic = 'media'").collect()
    for row in rows:
        event = json.loads(row["value"])
        assert {"event_type", "timestamp", "source", "version", "data"} <= set(event)
        data = event["data"]
        assert sum(map(len, data["items_by_type"].values())) == len(data["items"])
    assert rows


def test_a_function_registered_again_replaces_the_first(spark):
    spec = MappingSpec("tiktok", "test", "id", (f("text", "text", "STRING", "mark"),), (), (), 0.0)
    posts = spark.createDataFrame([(1, "A", '{"text": "Ab"}')], "n int, crawl_id string, text string").select(
        "n", "crawl_id", F.parse_json("text").alias("post"))
    registry = FunctionRegistry()
    for change, expected in ((F.lower, "ab"), (F.upper, "AB")):
        registry.register_preprocessing("mark", lambda value, change=change: Value(change(value.col.cast("string")), "string"))
        assert map_records(posts, spec, key_cols=["n"], registry=registry).first()["text"] == expected
