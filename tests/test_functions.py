"""Column functions against hand-traced vectors and small plain-Python models."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from postlens.functions import durations, numbers, tags, text, times
from postlens.functions.jsonvals import member


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def many(spark, fn, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r["r"] for r in df.select(fn(F.col("s")).alias("r")).collect()]


def test_clean_text_keeps_letters_of_every_script_and_drops_symbols(spark):
    # Vietnamese letters survive, the emoji, '+' and '%' are deleted, spaces are collapsed again.
    assert one(spark, text.clean_text(F.col("s")), "Sữa 😀 tốt + 5%") == "Sữa tốt 5"
    assert one(spark, text.clean_text(F.col("s")), None) == ""
    assert one(spark, text.clean_text(F.col("s")), " \t\u001c ") == ""


def test_collapse_whitespace_covers_unicode_and_separators(spark):
    assert one(spark, text.collapse_whitespace(F.col("s")), "  a  b\u001cc\n\nd  ") == "a b c d"


def test_truncate_adds_ellipsis_beyond_limit(spark):
    out = one(spark, text.truncate_text(F.col("s"), 50000), "x" * 50001)
    assert len(out) == 50003 and out.endswith("...")
    assert one(spark, text.truncate_text(F.col("s"), 5), "abcde") == "abcde"


def _chars(*ranges):
    return [chr(c) for lo, hi in ranges for c in range(lo, hi + 1)]


# Text drawn from the scripts, marks, digits, symbols, emoji and whitespace of posts.  Characters assigned
# after the JVM's Unicode version are classified by that version, so they are left out here.
POST_ALPHABET = _chars((0x09, 0x0D), (0x1C, 0x7E), (0xA0, 0x24F), (0x300, 0x36F), (0x370, 0x3FF), (0x400, 0x4FF),
                       (0x600, 0x6FF), (0x1E00, 0x1EFF), (0x2000, 0x206F), (0x20A0, 0x20BF), (0x2150, 0x218B),
                       (0x3000, 0x303F), (0x3040, 0x30FF), (0x4E00, 0x4EFF), (0xAC00, 0xACFF), (0x1F300, 0x1F64F),
                       (0x1F1E6, 0x1F1FF))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(POST_ALPHABET), max_size=30), min_size=1, max_size=8))
def test_clean_and_collapse_match_model(spark, values):
    assert many(spark, text.clean_text, values) == [model.clean(v) for v in values]
    assert many(spark, text.collapse_whitespace, values) == [model.collapse(v) for v in values]


def test_normalize_hashtags_vector(spark):
    # strings lose leading '#', are lower-cased and trimmed; '#' alone and numbers are dropped
    v = one(spark, tags.normalize_hashtags(F.parse_json(F.col("s"))), '["#AbC", "#", 7, " #x"]')
    assert v == ["abc", "#x"]


def test_tiktok_tag_and_mention_names(spark):
    hashtags = '[{"name": "#Foo"}, {"text": "Bar"}, {"name": ""}, "#Baz", "", 5, null, {"name": null}]'
    assert one(spark, tags.extract_hashtag_names(F.parse_json(F.col("s"))), hashtags) == ["foo", "bar", "baz", ""]
    mentions = '[{"username": "@Ann"}, {"name": "Bob"}, {"username": ""}, "@@Cid"]'
    assert one(spark, tags.extract_mention_names(F.parse_json(F.col("s"))), mentions) == ["Ann", "Bob", "Cid"]


def test_upload_date_vectors(spark):
    got = many(spark, times.upload_date, ["2025-12-25T23:59:59.000Z", "2025-07-12", "2025-13-45", None,
                                          "2024-12-24T23:30:00-05:00", "1708599588", ""])
    assert got == ["2025-12-25", "2025-07-12", "unknown", "unknown", "2024-12-24", "unknown", "unknown"]


def test_parse_post_timestamp_forms(spark):
    got = many(spark, times.parse_post_timestamp, ["2024-12-24T23:30:00-05:00", "2024-02-22T10:59:48",
                                                   "1708599588", "2024-07-12", "2024-13-01T00:00:00Z", "soon"])
    assert got == [dt.datetime(2024, 12, 25, 4, 30), dt.datetime(2024, 2, 22, 10, 59, 48),
                   dt.datetime(2024, 2, 22, 10, 59, 48), dt.datetime(2024, 7, 12), None, None]


def test_safe_int_vectors(spark):
    vals = ['"123"', '"invalid"', "null", "12.9", '"12.9"', "true", '" 42 "', '"1.2K"', "[1]", '{"a":1}', "-7"]
    got = many(spark, lambda c: numbers.safe_int(F.parse_json(c)), vals)
    assert got == [123, 0, 0, 12, 0, 1, 42, 0, 0, 0, -7]
    assert one(spark, numbers.safe_int(member(F.parse_json(F.col("s")), "missing")), "{}") == 0


def test_duration_vectors(spark):
    vals = ["PT4M13S", "PT45S", "4:13", "1:23:45", "", "invalid", "PT0S", "PT1H", "0:30", "PT", "253", None]
    assert many(spark, durations.duration_seconds, vals) == [253, 45, 253, 5025, 0, 0, 0, 3600, 30, 0, 0, 0]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"PT([0-9]{1,3}H)?([0-9]{1,3}M)?([0-9]{1,3}S)?", fullmatch=True),
                          st.from_regex(r"[0-9]{1,3}:[0-9]{1,2}(:[0-9]{1,2})?", fullmatch=True), st.text(max_size=6)),
                min_size=1, max_size=8))
def test_duration_matches_model(spark, values):
    assert many(spark, durations.duration_seconds, values) == [model.duration_seconds(v) for v in values]


def test_timestamps_do_not_depend_on_session_zone(spark):
    vals = ["2024-02-22T10:59:48", "2024-12-24T23:30:00-05:00", "2024-07-12", "1708599588"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(many(spark, lambda c: F.unix_timestamp(times.parse_post_timestamp(c)), vals))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == [1708599588, 1735101000, 1720742400, 1708599588]
