"""A spec file alone adds a platform.  The specs, crawls and posts here are made up for the test."""

import json

from crawl_data import message, video, write_tables
from postlens.plans.spec_files import ingest_from_spec_files
from postlens.specs import LIBRARY_SPECS


def test_platform_from_a_file(spark, tmp_path):
    clip = {"clip": "c1", "words": " So  good! ", "when": "2024-03-01T10:00:00Z", "post_id": 7}
    messages = [message(1, "A", "clips", "p/a", 1), message(2, "B", "tiktok", "p/b", 1), message(3, "C", "other", "p/c", 1)]
    folder = write_tables(spark, str(tmp_path / "in"), messages, [
        ("p/a", 1, json.dumps(clip)), ("p/a", 2, json.dumps({"id": None, **clip})), ("p/b", 1, video("9", 3)), ("p/c", 1, "{}")])
    specs = tmp_path / "specs"
    specs.mkdir()
    text = {"source_field": "words", "target_field": "description", "preprocessing": ["clean_text"]}
    when = {"source_field": "when", "target_field": "date_posted", "target_type": "TIMESTAMP", "preprocessing": ["parse_iso_timestamp"]}
    spec = {"platform": "clips", "schema_version": "1.0.0", "field_mappings": {"all": {"a": text, "b": when}}}
    for name, content in {"clips_schema_v1": json.dumps(spec), "broken_schema_v1": "{", "nameless_schema_v1": "{}", "list_schema_v1": "[]",
                          "tiktok_schema_v1": (LIBRARY_SPECS / "tiktok_schema_v1.json").read_text()}.items():
        (specs / f"{name}.json").write_text(content)
    (specs / "other.json").write_text(json.dumps({**spec, "platform": "other"}))  # not named like a spec
    for _ in range(2):
        found = ingest_from_spec_files(spark, folder, str(specs), str(tmp_path / "out")).collect()
        assert sorted((r["id"], r["platform"], r["table_name"], r["content"], str(r["date_posted"])) for r in found) == [
            ("7_A", "clips", "posts", "So good!", "2024-03-01 10:00:00"), ("9_B", "tiktok", "tiktok_posts", "hello", "2024-04-03 10:00:00"),
            ("_A", "clips", "posts", "So good!", "2024-03-01 10:00:00")]
        assert spark.read.parquet(str(tmp_path / "out/tables/posts")).count() == 2
