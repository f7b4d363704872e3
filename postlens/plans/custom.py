"""User-supplied specs and functions: mapping with any registered spec, and extending the function registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import jsonvals as J
from postlens.functions.registry import FunctionRegistry, Value
from postlens.operators.mapping import DEFAULT_AS_OF, map_records as map_with_spec
from postlens.plans import posts as P
from postlens.specs import MappingSpec, c, f, get_spec
from postlens.sources.tables import read_table


def map_records(spark: SparkSession, base_dir: str, platform: str = "tiktok", version: str = "minimal",
                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Map the raw posts of a platform's crawls with the spec registered for (platform, version)."""
    posts = P.crawl_posts(spark, base_dir, platform)
    lexicon = read_table(spark, base_dir, "lexicon")
    return map_with_spec(posts, get_spec(platform, version), lexicon=lexicon, as_of=as_of)


def url_host(value: Value) -> Value:
    """Preprocessing step: the lower-cased host of a URL, '' when there is none."""
    text = J.as_text(value.col) if value.kind == "variant" else value.col
    host = F.regexp_extract(F.coalesce(text, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)
    return Value(F.lower(host), "string")


def engagement_per_thousand_followers(ctx) -> Column:
    """Computed field: engagement per 1,000 followers, 0.0 without followers."""
    followers = F.coalesce(ctx.col("author_follower_count"), F.lit(0))
    total = ctx.col("total_engagement")
    return F.when(followers > 0, total * F.lit(1000.0) / followers).otherwise(F.lit(0.0))


def custom_registry() -> FunctionRegistry:
    reg = FunctionRegistry()
    reg.register_preprocessing("url_host", url_host)
    reg.register_computation("engagement_per_thousand_followers", engagement_per_thousand_followers)
    return reg


CUSTOM_SPEC = MappingSpec(
    platform="tiktok", version="custom-example", id_source="id",
    fields=(f("id", "video_id", "STRING", check="non_empty_string", required=True),
            f("webVideoUrl", "video_host", "STRING", "url_host"),
            f("authorMeta.avatar", "avatar_host", "STRING", "url_host"),
            f("authorMeta.fans", "author_follower_count", "INT64", "safe_int", default=0),
            f("diggCount", "digg_count", "INT64", "safe_int", default=0),
            f("commentCount", "comment_count", "INT64", "safe_int", default=0),
            f("shareCount", "share_count", "INT64", "safe_int", default=0)),
    computed=(c("total_engagement", "INT64", "sum_tiktok_engagement"),
              c("engagement_per_thousand_followers", "FLOAT64", "engagement_per_thousand_followers")),
    required=("video_id",), min_quality=0.0)


def custom_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """TikTok posts mapped with a spec that calls user-registered preprocessing and computed-field functions."""
    posts = P.crawl_posts(spark, base_dir, "tiktok")
    m = map_with_spec(posts, CUSTOM_SPEC, registry=custom_registry())
    return m.select("snapshot_path", "line_no", "elem_pos", "crawl_id", "video_id", "video_host", "avatar_host",
                    "author_follower_count", "total_engagement", "engagement_per_thousand_followers")
