"""Per-post reports: the individual mapping steps and enrichments, one row per post (or member).

Raw-level reports read the parsed variant directly; mapped-level reports read
the typed columns.  All are narrow projections or ``explode``s of the post rows,
so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import jsonvals as J
from postlens.functions.durations import duration_seconds, is_short
from postlens.functions.numbers import safe_int
from postlens.functions.registry import attachment_codes
from postlens.functions.structured import extract_address, parse_attachments as parse_attachment_list
from postlens.functions.structured import parse_links, parse_reactions, reactions_sum
from postlens.functions.tags import extract_hashtag_names, extract_mention_names, normalize_hashtags
from postlens.functions.text import clean_text, collapse_whitespace, truncate_text
from postlens.functions.times import parse_post_timestamp, upload_date
from postlens.operators.mapping import by_platform, preprocessed
from postlens.functions.registry import DEFAULT_REGISTRY
from postlens.plans import posts as P
from postlens.jobs.outputs import OutputLayout
from postlens.operators.runs import raw_date_text
from postlens.sinks.writers import append_new
from postlens.sources import snapshots as S
from postlens.sources.tables import read_table
from postlens.specs import get_spec

KEY = list(S.POST_KEY)
TEXT_MEMBERS = ("content", "text", "title")
#: Count members read leniently, per platform.
COUNT_MEMBERS = {
    "facebook": ("likes", "num_comments", "num_shares"),
    "tiktok": ("playCount", "diggCount", "commentCount", "shareCount", "collectCount"),
    "youtube": ("viewCount", "likes", "commentsCount"),
}
#: Members each platform stores as JSON text.
JSON_MEMBERS = {
    "facebook": ("num_likes_type", "count_reactions_type", "attachments", "about", "input"),
    "tiktok": ("videoMeta.subtitleLinks", "detailedMentions"),
    "youtube": ("descriptionLinks", "channelDescriptionLinks", "aboutChannelInfo", "formats"),
}


def _per_platform_rows(posts: DataFrame, members: dict[str, tuple[str, ...]], build) -> DataFrame:
    """Explode one struct per (post, member), choosing the member list by platform."""
    arrays = None
    for platform, names in members.items():
        arr = F.array(*[build(n) for n in names])
        arrays = F.when(F.col("platform") == F.lit(platform), arr) if arrays is None else arrays.when(
            F.col("platform") == F.lit(platform), arr)
    return posts.select(*KEY, F.explode(arrays).alias("r")).select(*KEY, "r.*")


def clean_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapsed, cleaned and truncated text of each post's content, text and title strings."""
    posts = S.raw_posts(read_table(spark, base_dir, "snapshot_lines"))
    fields = F.array(*[F.struct(F.lit(m).alias("field"), J.string_value(J.member(F.col("post"), m)).alias("s"))
                       for m in TEXT_MEMBERS])
    rows = posts.select(*KEY, F.explode(fields).alias("r")).where(F.col("r.s").isNotNull())
    cleaned = clean_text(F.col("r.s"))
    return rows.select(*KEY, F.col("r.field").alias("field"), collapse_whitespace(F.col("r.s")).alias("collapsed"),
                       cleaned.alias("cleaned"), truncate_text(cleaned, 100).alias("truncated"))


def post_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised hashtags (and TikTok mentions) of every supported post."""
    posts = P.supported_posts(spark, base_dir)
    v = F.col("post")
    tiktok = F.col("platform") == F.lit("tiktok")
    hashtags = F.when(tiktok, extract_hashtag_names(J.member(v, "hashtags"))).otherwise(
        normalize_hashtags(J.member(v, "hashtags")))
    mentions = F.when(tiktok, extract_mention_names(J.member(v, "mentions")))
    return posts.select(*KEY, "platform", hashtags.alias("hashtags"), mentions.alias("mentions"))


def post_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posting time, parsed instant and upload date (taken from the text) of every supported post."""
    posts = P.supported_posts(spark, base_dir)
    raw = raw_date_text(F.col("post"), F.col("platform"))
    return posts.select(*KEY, "platform", raw.alias("raw_date")).select(
        *KEY, "platform", "raw_date", parse_post_timestamp(F.col("raw_date")).alias("posted_at"),
        upload_date(F.col("raw_date")).alias("upload_date"))


def coerce_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each engagement count member of each supported post, read leniently as an integer."""
    posts = P.supported_posts(spark, base_dir)

    def build(name):
        m = J.member(F.col("post"), name)
        return F.struct(F.lit(name).alias("member"), F.to_json(m).alias("raw"), safe_int(m).alias("value"))

    return _per_platform_rows(posts, COUNT_MEMBERS, build)


def json_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each nested member the post tables keep as JSON text, serialised."""
    posts = P.supported_posts(spark, base_dir)

    def build(name):
        return F.struct(F.lit(name).alias("member"), J.json_to_string(J.member(F.col("post"), name)).alias("json"))

    return _per_platform_rows(posts, JSON_MEMBERS, build)


def video_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """YouTube duration text as seconds, and whether the video is a short."""
    posts = P.supported_posts(spark, base_dir).where(F.col("platform") == F.lit("youtube"))
    raw = J.as_text(J.member(F.col("post"), "duration"))
    secs = F.coalesce(duration_seconds(raw), F.lit(0).cast("bigint"))
    return posts.select(*KEY, raw.alias("raw"), secs.alias("seconds"), is_short(secs).alias("is_short"))


def _facebook_raw(spark, base_dir) -> DataFrame:
    return P.crawl_posts(spark, base_dir, "facebook")


def reaction_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Facebook post's reactions as typed (type, count) pairs, with their sum."""
    r = parse_reactions(J.member(F.col("post"), "count_reactions_type"))
    return _facebook_raw(spark, base_dir).select(*KEY, r.alias("reactions")).withColumn(
        "reactions_sum", reactions_sum(F.col("reactions")))


def parse_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Facebook post's attachments as typed records."""
    a = parse_attachment_list(J.member(F.col("post"), "attachments"))
    return _facebook_raw(spark, base_dir).select(*KEY, a.alias("attachments"))


def page_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Facebook page's address from its about sections."""
    return _facebook_raw(spark, base_dir).select(*KEY, extract_address(J.member(F.col("post"), "about")).alias(
        "page_address"))


def description_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each YouTube video's description links as (url, text) pairs."""
    posts = P.crawl_posts(spark, base_dir, "youtube")
    return posts.select(*KEY, parse_links(J.member(F.col("post"), "descriptionLinks")).alias("links"))


MAPPED_COMMON = ["snapshot_path", "line_no", "elem_pos", "platform"]


def _mapped_union(spark, base_dir, per_platform: dict[str, list[Column]], with_language=False,
                  keep_scores=False) -> DataFrame:
    """Columns of mapped posts, one list for each platform; columns at the same place get the name of the first."""
    lexicon = read_table(spark, base_dir, "lexicon") if with_language else None
    m = P.map_platforms(P.supported_posts(spark, base_dir, per_platform), lexicon, keep_scores=keep_scores)
    names = m.select(*next(iter(per_platform.values()))).columns
    merged = [by_platform(dict(zip(per_platform, options))) for options in zip(*per_platform.values())]
    return m.select(*MAPPED_COMMON, *(column.alias(name) for name, column in zip(names, merged)))


def engagement_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total engagement and engagement rate of every mapped post, by its platform's formula."""
    null_rate = F.lit(None).cast("double").alias("engagement_rate")
    return _mapped_union(spark, base_dir, {
        "facebook": [F.col("total_reactions").alias("total_engagement"), null_rate],
        "tiktok": [F.col("total_engagement"), F.col("engagement_rate")],
        "youtube": [F.col("total_engagement"), F.col("engagement_rate")],
    })


def attachment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attachment count and video / image flags of every Facebook post."""
    return _mapped_union(spark, base_dir, {"facebook": [F.col("media_count"), F.col("has_video"),
                                                        F.col("has_image")]})


def text_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned body length, title length and hashtag count of every mapped post."""
    nb = F.lit(None).cast("bigint")
    return _mapped_union(spark, base_dir, {
        "facebook": [F.col("text_length"), nb.alias("title_length"), nb.alias("hashtag_count")],
        "tiktok": [nb.alias("text_length"), nb.alias("title_length"), F.col("hashtag_count")],
        "youtube": [F.col("text_length"), F.col("title_length"), nb.alias("hashtag_count")],
    })


def video_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aspect-ratio class and music flag of every TikTok video."""
    return _mapped_union(spark, base_dir, {"tiktok": [F.col("video_aspect_ratio"), F.col("has_music")]})


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon language of each Facebook and YouTube post body, with its hit count."""
    cols = [F.col("language"), F.col("hits")]
    return _mapped_union(spark, base_dir, {"facebook": cols, "youtube": cols}, True, True)


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean lexicon polarity of each Facebook and YouTube post body."""
    cols = [F.col("sentiment_score"), F.col("scored_tokens")]
    return _mapped_union(spark, base_dir, {"facebook": cols, "youtube": cols}, True, True)


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness score (0 to 1) of every mapped post."""
    cols = [F.col("data_quality_score")]
    return _mapped_union(spark, base_dir, {"facebook": cols, "tiktok": cols, "youtube": cols})


def validate_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing required fields and low quality, flagged per mapped post; nothing is dropped."""
    per = {}
    for platform in P.PLATFORMS:
        spec = get_spec(platform)
        checks = [F.when(~J.present(F.col(c)), F.lit(f"missing:{c}")) for c in spec.required]
        checks.append(F.when(F.col("data_quality_score") < F.lit(spec.min_quality), F.lit("low_quality")))
        issues = F.array_compact(F.array(*checks))
        per[platform] = [issues.alias("issues")]
    return _mapped_union(spark, base_dir, per).withColumn("valid", F.size("issues") == 0)


def validate_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mapped value that failed its validation rule, with what replaced it."""
    from postlens.operators.mapping import _passes

    per_platform = {}
    for platform in P.PLATFORMS:
        failures = []
        for rule in get_spec(platform).fields:
            if not rule.validation:
                continue
            value = preprocessed(rule, F.col("post"), DEFAULT_REGISTRY)
            text = J.as_text(value.col) if value.kind == "variant" else value.col.cast("string")
            failures.append(F.when(~_passes(rule.validation, value), F.struct(
                F.lit(rule.target).alias("column_name"), F.lit(rule.validation).alias("rule"),
                text.alias("raw_value"),
                F.lit(None if rule.default is None else str(rule.default)).cast("string").alias("replaced_by"))))
        per_platform[platform] = F.array_compact(F.array(*failures))
    return P.supported_posts(spark, base_dir).select(*MAPPED_COMMON, F.explode(by_platform(per_platform)).alias("f")).select(
        *MAPPED_COMMON, "f.*")


def detect_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """The platform each raw post's top-level keys indicate, or 'unknown'."""
    posts = S.raw_posts(read_table(spark, base_dir, "snapshot_lines"))
    return posts.select(*KEY, detected_platform(F.col("post")).alias("detected_platform"))


#: Top-level keys that identify each platform, tested in this order.
PLATFORM_KEYS = (("facebook", ("post_id", "url", "date_posted")),
                 ("tiktok", ("id", "webVideoUrl", "createTimeISO")),
                 ("youtube", ("id", "url", "title", "channelId")))


def detected_platform(post: Column) -> Column:
    out = F.lit("unknown")
    for platform, keys in reversed(PLATFORM_KEYS):
        has_all = F.lit(True)
        for k in keys:
            has_all = has_all & J.member(post, k).isNotNull()
        out = F.when(has_all, F.lit(platform)).otherwise(out)
    return out


def quarantine_posts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set aside snapshot content that cannot be mapped, each item with its reason, in the quarantine table.

    The table lies in ``output_dir`` (default: a folder of this input below the checkpoint folder).  Items already
    there are not added again.
    """
    from postlens.plans.runs import default_output

    out = OutputLayout(output_dir) if output_dir else default_output(spark, base_dir, "quarantine")
    rows = unmappable_content(spark, base_dir).checkpoint()
    append_new(rows, out.quarantine, [*KEY, "reason"])
    return rows


def unmappable_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot content that cannot be mapped, each item with its reason."""
    from postlens.sources import messages as M

    lines = read_table(spark, base_dir, "snapshot_lines")
    ctx = (M.accepted_crawls(read_table(spark, base_dir, "crawl_messages"))
           .select(F.col("gcs_path").alias("snapshot_path"), "crawl_id", "platform"))
    bad = S.rejected_lines(lines).join(ctx, "snapshot_path", "left").select(*KEY, "crawl_id", "reason")
    posts = S.raw_posts(lines).select(*KEY).join(ctx, "snapshot_path", "left")
    reason = (F.when(F.col("crawl_id").isNull(), F.lit("no_crawl"))
              .when(F.col("platform").isNull(), F.lit("no_platform"))
              .when(~F.col("platform").isin(*P.PLATFORMS), F.lit("unknown_platform")))
    unmapped = posts.select(*KEY, "crawl_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return bad.unionByName(unmapped)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set-aside items per crawl (NULL when no crawl announced the file) and reason, with the files involved."""
    q = unmappable_content(spark, base_dir)
    return q.groupBy("crawl_id", "reason").agg(F.count(F.lit(1)).alias("items"),
                                               F.count_distinct("snapshot_path").alias("files"))
