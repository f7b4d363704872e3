"""Pushed "crawl finished" messages.

Each delivery carries a base64 payload ``{event_type, timestamp, source,
data:{crawl_id, snapshot_id, gcs_path, platform, competitor, brand, category
[, posts]}}``.  Redeliveries repeat the ``message_id``.  Decoding never drops a
message: a message that cannot be used keeps a ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.cache import cached
from postlens.functions.jsonvals import array_elements, as_text, is_array, is_object, member
from postlens.functions.text import strip_whitespace
from postlens.functions.times import iso_instant

#: Standard base64 with padding.
BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

CONTEXT_COLUMNS = ("crawl_id", "snapshot_id", "gcs_path", "platform", "competitor", "brand", "category")
DECODED_COLUMNS = ("message_id", "publish_time", "event_type", "crawl_id", "snapshot_id", "gcs_path", "platform",
                   "competitor", "brand", "category", "crawl_date", "has_inline_posts", "reject_reason")
SUPPORTED_PLATFORMS = ("facebook", "tiktok", "youtube")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``: its delivery with the lowest attempt number.

    ``min_by`` is an aggregate, so redeliveries are combined map-side before
    the shuffle on ``message_id``.
    """
    order = F.struct("delivery_attempt", "publish_time", "data")
    return (messages.groupBy("message_id")
            .agg(F.min_by(F.struct("publish_time", "data"), order).alias("m"))
            .select("message_id", "m.*"))


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def decode_payloads(deliveries: DataFrame) -> DataFrame:
    """Decode ``data`` and keep the parsed ``payload`` variant next to the decoded columns."""
    first, second = cached("decode-payload-columns", _decode_columns)
    return deliveries.select(*first).select("*", F.when(F.col("_lead") == F.lit("{"), F.col("_parsed")).alias(
        "payload")).select(*second)


def _decode_columns():
    data = F.col("data")
    b64_ok = data.rlike(BASE64)
    text = F.when(b64_ok, F.unbase64(data)).cast("string")
    utf8_ok = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    parsed = F.when(utf8_ok, F.try_parse_json(text))
    first = [F.col("message_id"), F.col("publish_time"), data, b64_ok.alias("_b64"), utf8_ok.alias("_utf8"),
             parsed.alias("_parsed"), F.regexp_extract(text, r"^[ \t\r\n]*(.)", 1).alias("_lead")]
    p = F.col("payload")
    body = member(p, "data")
    body_ok = is_object(body) & (F.coalesce(F.size(F.try_variant_get(body, "$", "map<string,variant>")), F.lit(0)) > 0)
    fields = {name: as_text(member(p, "data." + name)) for name in CONTEXT_COLUMNS}
    ts_text = as_text(member(p, "timestamp"))
    platform = F.lower(strip_whitespace(fields["platform"]))
    reason = (F.when(_missing(data), F.lit("no_data"))
              .when(~F.col("_b64"), F.lit("bad_base64"))
              .when(~F.col("_utf8"), F.lit("bad_utf8"))
              .when(p.isNull(), F.lit("bad_json"))
              .when(~body_ok, F.lit("empty_data"))
              .when(_missing(fields["crawl_id"]), F.lit("missing_crawl_id"))
              .when(_missing(fields["snapshot_id"]), F.lit("missing_snapshot_id"))
              .when(_missing(fields["gcs_path"]), F.lit("missing_path")))
    second = [
        F.col("message_id"), F.col("publish_time"),
        as_text(member(p, "event_type")).alias("event_type"),
        *[fields[c].alias(c) for c in ("crawl_id", "snapshot_id", "gcs_path")],
        platform.alias("platform"),
        *[fields[c].alias(c) for c in ("competitor", "brand", "category")],
        iso_instant(ts_text).alias("crawl_date"),
        F.when(p.isNotNull(), is_array(member(p, "data.posts"))).alias("has_inline_posts"),
        reason.alias("reject_reason"),
        p]
    return first, second


def decode_ingestion_events(messages: DataFrame) -> DataFrame:
    """Crawl context per distinct message, with a ``reject_reason`` for unusable ones."""
    return decode_payloads(first_deliveries(messages)).select(*DECODED_COLUMNS)


def earliest_per_crawl(decoded: DataFrame) -> DataFrame:
    """Accepted messages reduced to one per ``crawl_id``: the earliest published.

    Rejected messages are passed over by the aggregate.  A filter before it would be moved below the decoding, and then parse
    every message again for each field that its condition reads.
    """
    others = [c for c in decoded.columns if c != "crawl_id"]
    accepted = F.when(F.col("reject_reason").isNull(), F.struct("publish_time", "message_id"))
    return (decoded.groupBy("crawl_id").agg(F.min_by(F.struct(*others), accepted).alias("m"))
            .where(F.col("m").isNotNull()).select("crawl_id", "m.*"))


def accepted_crawls(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The crawls to process: one row per accepted ``crawl_id`` with its context."""
    decoded = decode_payloads(first_deliveries(messages))
    if not keep_payload:
        decoded = decoded.drop("payload")
    return earliest_per_crawl(decoded)


def read_inline_posts(messages: DataFrame) -> DataFrame:
    """Posts carried in the message body (``data.posts``), one row per object element.

    The platform defaults to facebook when the message names none.  Rows have
    the same shape as snapshot posts plus context, so they map the same way.
    """
    crawls = accepted_crawls(messages, keep_payload=True).where(F.col("has_inline_posts"))
    exploded = crawls.select(
        "crawl_id", F.coalesce(F.col("platform"), F.lit("facebook")).alias("platform"),
        F.posexplode(array_elements(member(F.col("payload"), "data.posts"))).alias("elem_pos", "post"))
    return (exploded.where(is_object(F.col("post")))
            .select("crawl_id", F.col("elem_pos").cast("int").alias("elem_pos"), "platform", "post"))
