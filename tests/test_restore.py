"""The archive alone restores the post tables.  The crawls and posts are made up for the test."""

import json

from crawl_data import message, video, write_tables
from postlens.plans import runs
from postlens.plans.restore import rebuild_from_archive


def test_rebuilt_tables_equal_the_written_ones(spark, tmp_path):
    page = {"post_id": "f1", "url": "https://example.com/1", "content": "good  ă\U0001f44d\n", "date_posted": "2024-03-01T10:00:00.123Z",
            "hashtags": ["#A", None, "b"], "likes": "12", "page_name": ""}
    clip = {"id": "y1", "title": "t", "date": "2024-03-02", "duration": "PT1M", "text": None}
    lines = [("p/a", 1, video("1", 1)), ("p/a", 2, video("1", 1)), ("p/a", 3, video("2", 2, createTimeISO=None, text="")),
             ("p/f", 1, json.dumps(page)), ("p/f", 2, '{"post_id": null}'), ("p/y", 1, json.dumps(clip))]
    messages = [message(1, "A", "tiktok", "p/a", 1, competitor=""), message(2, "F", "facebook", "p/f", 2, brand=None, category="x=/%y"),
                message(3, "Y", "youtube", "p/y", 3, competitor="unknown")]
    folder = write_tables(spark, str(tmp_path / "in"), messages, lines)
    runs.write_post_tables(spark, folder, str(tmp_path / "written"))
    for _ in range(2):
        found = {r["crawl_id"]: r for r in rebuild_from_archive(spark, folder, str(tmp_path / "out")).collect()}
        for name in ("facebook_posts", "tiktok_posts", "youtube_posts"):
            written, rebuilt = (spark.read.parquet(str(tmp_path / f"{place}/tables/{name}")) for place in ("written", "out"))
            assert written.schema == rebuilt.schema
            assert sorted(map(repr, written.collect())) == sorted(map(repr, rebuilt.collect()))
    assert [found[c]["posts"] for c in "AFY"] == [3, 2, 1]
    assert (found["A"]["competitor"], found["F"]["brand"], found["Y"]["competitor"]) == ("", None, "unknown")
    assert (found["F"]["hashtags"], found["F"]["text_chars"], found["F"]["engagement"]) == (2, len("good ă"), 12)
    days = runs.write_archive(spark, folder, str(tmp_path / "out")).collect()
    assert {(r["crawl_id"], r["competitor"], r["brand"], r["category"]) for r in days} == {
        ("A", "", "b", "k"), ("F", "c", "unknown", "x=/%y"), ("Y", "unknown", "b", "k")}
