"""Queries compared row by row with the plain-Python model, on the small copy of the tables
that holds nulls, repeated rows and repeated keys."""

import datetime as dt
import hashlib
import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import model
from postlens.plans import features, media, posts, reports, runs, tracking
from postlens.specs import get_spec


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(folder, table):
    out = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return out


@pytest.fixture(scope="module")
def inputs(odd):
    lines = [(r["snapshot_path"], r["line_no"], r["line"]) for r in _rows(odd, "snapshot_lines")]
    lexicon = {r["word"]: (r["lang"], r["polarity"]) for r in _rows(odd, "lexicon")}
    return {"messages": _rows(odd, "crawl_messages"), "lines": lines, "lexicon": lexicon,
            "updates": _rows(odd, "media_status_updates")}


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, str) and isinstance(b, str) and a[:1] in "[{" and b[:1] in "[{":
        try:
            return json.loads(a) == json.loads(b)
        except ValueError:
            pass
    return a == b


def assert_rows_match(expected: dict, got: dict):
    assert set(got) == set(expected)
    bad = [(k, c, e[c], got[k].get(c)) for k, e in expected.items() for c in e if not same(e[c], got[k].get(c))]
    assert not bad, bad[:5]


def test_decode_ingestion_events(spark, odd, inputs):
    expected = {}
    for m in model.first_deliveries(inputs["messages"]):
        d = model.decode(m)
        d.pop("payload")
        expected[d["message_id"]] = d
    got = {r["message_id"]: r.asDict() for r in posts.decode_ingestion_events(spark, odd).collect()}
    assert_rows_match(expected, got)


def test_read_snapshots(spark, odd, inputs):
    expected = Counter((p, ln, i, json.dumps(e, sort_keys=True)) for p, ln, i, e in model.snapshot_posts(inputs["lines"]))
    got = Counter((r["snapshot_path"], r["line_no"], r["elem_pos"], json.dumps(json.loads(r["post"]), sort_keys=True))
                  for r in posts.read_snapshots(spark, odd).collect())
    assert got == expected


@pytest.mark.parametrize("platform", ["facebook", "tiktok", "youtube"])
def test_normalize_matches_model(spark, odd, inputs, platform):
    spec = get_spec(platform)
    expected = {}
    for crawl, key, post in model.crawl_posts(inputs["messages"], inputs["lines"]):
        if crawl["platform"] == platform:
            row = model.map_post(spec, crawl, post, inputs["lexicon"])
            row.pop("hits", None)
            row.pop("scored_tokens", None)
            expected[key + (crawl["crawl_id"],)] = row
    df = getattr(posts, f"normalize_{platform}")(spark, odd)
    got = {(r["snapshot_path"], r["line_no"], r["elem_pos"], r["crawl_id"]): r.asDict() for r in df.collect()}
    assert expected, "the test data holds posts of every platform"
    assert_rows_match(expected, got)


def test_detect_language_hits(spark, odd, inputs):
    expected = {}
    for crawl, key, post in model.crawl_posts(inputs["messages"], inputs["lines"]):
        if crawl["platform"] in ("facebook", "youtube"):
            row = model.map_post(get_spec(crawl["platform"]), crawl, post, inputs["lexicon"])
            expected[key] = {"language": row["language"], "hits": row["hits"]}
    got = {(r["snapshot_path"], r["line_no"], r["elem_pos"]): r.asDict()
           for r in features.detect_language(spark, odd).collect()}
    assert_rows_match(expected, got)


def test_media_items(spark, odd, inputs):
    expected = {}
    for crawl, (p, ln, i), post in model.crawl_posts(inputs["messages"], inputs["lines"]):
        if crawl["platform"] not in model.PLATFORMS:
            continue
        pid = model.media_post_id(crawl["platform"], post)
        for j, (typ, mid, url, thumb, dur) in enumerate(model.media_items(crawl["platform"], post)):
            expected[(p, ln, i, j)] = {"crawl_id": crawl["crawl_id"], "post_id": pid, "type": typ, "media_id": mid,
                                       "url": url, "thumbnail_url": thumb, "duration": dur}
    got = {(r["snapshot_path"], r["line_no"], r["elem_pos"], r["item_pos"]): r.asDict()
           for r in media.media_items(spark, odd).collect()}
    assert_rows_match(expected, got)


def test_tracking_id_vector(spark):
    from pyspark.sql import functions as F
    from postlens.operators.media import tracking_media_id

    df = spark.createDataFrame([("crawl_123", "post_456", "image", "https://example.com/image1.jpg")], "c string, p string, t string, u string")
    got = df.select(tracking_media_id(F.col("c"), F.col("p"), F.col("t"), F.col("u")).alias("m")).first()["m"]
    assert got == "crawl_123_post_456_image_" + hashlib.md5(b"https://example.com/image1.jpg").hexdigest()[:8]
    assert got == "crawl_123_post_456_image_b1dbc962"


def test_apply_media_status(spark, odd, inputs):
    tracked = {r["media_id"]: r["detection_timestamp"] for r in media.track_detected_media(spark, odd).collect()}
    expected = model.fold_status(tracked, inputs["updates"])
    got = {r["media_id"]: r.asDict() for r in tracking.apply_media_status(spark, odd).collect()}
    assert_rows_match(expected, got)


def test_posts_by_upload_date_and_summary(spark, odd, inputs):
    counts = Counter()
    for crawl, key, post in model.crawl_posts(inputs["messages"], inputs["lines"]):
        p = crawl["platform"]
        if p in model.PLATFORMS:
            field = {"facebook": "date_posted", "tiktok": "createTimeISO", "youtube": "date"}[p]
            counts[(model.upload_date(model.jtext(model.get_path(post, field)[1])), p)] += 1
    got = {(r["upload_date"], r["platform"]): r["posts"] for r in reports.posts_by_upload_date(spark, odd).collect()}
    assert got == dict(counts)
    s = reports.upload_date_summary(spark, odd).first()
    assert s["total_posts"] == sum(counts.values())
    assert s["unknown_posts"] == sum(v for (d, _), v in counts.items() if d == "unknown")


def test_run_summary(spark, odd, inputs):
    crawls = model.accepted_crawls(inputs["messages"])
    read = Counter(c["crawl_id"] for c, _, _ in model.crawl_posts(inputs["messages"], inputs["lines"]))
    got = {r["crawl_id"]: r.asDict() for r in runs.run_summary(spark, odd).collect()}
    assert set(got) == set(crawls)
    for cid, c in crawls.items():
        err = ("no_platform" if c["platform"] is None else "unknown_platform" if c["platform"] not in model.PLATFORMS
               else "no_posts" if read[cid] == 0 else None)
        assert got[cid]["posts_read"] == read[cid]
        assert got[cid]["error"] == err
        assert got[cid]["posts_mapped"] + got[cid]["posts_quarantined"] == read[cid]


def test_quarantine_posts(spark, odd, inputs):
    crawls = model.accepted_crawls(inputs["messages"])
    by_path = {}
    for c in crawls.values():
        by_path.setdefault(c["gcs_path"], []).append(c)
    expected = Counter()
    for path, ln, line in inputs["lines"]:
        kind, elems = model.line_elements(line)
        cids = [c["crawl_id"] for c in by_path.get(path, [])] or [None]
        for cid in cids:
            if kind == "bad_json":
                expected[(path, ln, None, cid, "bad_json")] += 1
            elif kind == "scalar":
                expected[(path, ln, None, cid, "not_object")] += 1
            for i, e in enumerate(elems):
                if not isinstance(e, dict):
                    expected[(path, ln, i, cid, "not_object")] += 1
    for path, ln, i, _ in model.snapshot_posts(inputs["lines"]):
        cs = by_path.get(path, [])
        if not cs:
            expected[(path, ln, i, None, "no_crawl")] += 1
        for c in cs:
            if c["platform"] is None:
                expected[(path, ln, i, c["crawl_id"], "no_platform")] += 1
            elif c["platform"] not in model.PLATFORMS:
                expected[(path, ln, i, c["crawl_id"], "unknown_platform")] += 1
    got = Counter((r["snapshot_path"], r["line_no"], r["elem_pos"], r["crawl_id"], r["reason"])
                  for r in features.quarantine_posts(spark, odd).collect())
    assert got == expected


def test_coerce_numbers_and_timestamps(spark, odd, inputs):
    members = {"facebook": ("likes", "num_comments", "num_shares"),
               "tiktok": ("playCount", "diggCount", "commentCount", "shareCount", "collectCount"),
               "youtube": ("viewCount", "likes", "commentsCount")}
    dates = {"facebook": "date_posted", "tiktok": "createTimeISO", "youtube": "date"}
    want_nums, want_ts = {}, {}
    for crawl, key, post in model.crawl_posts(inputs["messages"], inputs["lines"]):
        p = crawl["platform"]
        if p not in model.PLATFORMS:
            continue
        for m in members[p]:
            present, v = model.get_path(post, m)
            want_nums[key + (m,)] = {"value": model.safe_int(v),
                                     "raw": json.dumps(v) if present else None}
        present, v = model.get_path(post, dates[p])
        text = model.jtext(v) if present else None
        want_ts[key] = {"raw_date": text, "posted_at": model.posted_at(text), "upload_date": model.upload_date(text)}
    got_nums = {(r["snapshot_path"], r["line_no"], r["elem_pos"], r["member"]): r.asDict()
                for r in features.coerce_numbers(spark, odd).collect()}
    assert set(got_nums) == set(want_nums)
    assert all(got_nums[k]["value"] == v["value"] and same(v["raw"], got_nums[k]["raw"]) or
               (v["raw"] is not None and json.loads(v["raw"]) == json.loads(got_nums[k]["raw"]) and
                got_nums[k]["value"] == v["value"]) for k, v in want_nums.items())
    got_ts = {(r["snapshot_path"], r["line_no"], r["elem_pos"]): r.asDict()
              for r in features.post_timestamps(spark, odd).collect()}
    assert_rows_match(want_ts, got_ts)


def test_media_work_order_numbers_items_in_order(spark, odd):
    rows = media.media_work_order(spark, odd).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["crawl_id"], r["category"]), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r["line_no"], r["elem_pos"], r["item_pos"]))
        assert [r["seq"] for r in members] == list(range(1, len(members) + 1))


def test_sequence_within_matches_row_number_across_buckets(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from postlens.operators.media import sequence_within

    # a hot group spread over many buckets, a small group, and ties broken by the second order column
    rows = [("hot", i // 2, i % 2) for i in range(200)] + [("cold", 5, 0), ("cold", 1, 0), ("cold", 3, 1)]
    df = spark.createDataFrame(rows, "g string, line_no long, pos int")
    got = sequence_within(df, ["g"], ["line_no", "pos"], F.floor(F.col("line_no") / 7))
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("line_no", "pos")))
    assert sorted(map(tuple, got.select("g", "line_no", "pos", "seq").collect())) == \
        sorted(map(tuple, want.select("g", "line_no", "pos", "seq").collect()))
