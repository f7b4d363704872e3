"""A lean TikTok spec (version ``minimal``): identity, counts, author and music, without text cleaning."""

from postlens.specs import MappingSpec, c, f, register_spec

# Source path, target column, type, preprocessing steps, validation, max length, default.
FIELDS = (
    f("id", "video_id", "STRING", check="non_empty_string", required=True),
    f("webVideoUrl", "video_url", "STRING", check="url_format", required=True),
    f("text", "description", "STRING"),
    f("createTimeISO", "date_posted", "TIMESTAMP", "parse_iso_timestamp", required=True),
    f("createTimeISO", "grouped_date", "DATE", "extract_date_only"),
    f("authorMeta.name", "user_username", "STRING"),
    f("authorMeta.nickName", "author_name", "STRING"),
    f("authorMeta.id", "user_profile_id", "STRING"),
    f("authorMeta.verified", "author_verified", "BOOL", default=False),
    f("authorMeta.fans", "author_follower_count", "INT64", "safe_int", default=0),
    f("playCount", "play_count", "INT64", "safe_int", default=0),
    f("diggCount", "digg_count", "INT64", "safe_int", default=0),
    f("commentCount", "comment_count", "INT64", "safe_int", default=0),
    f("shareCount", "share_count", "INT64", "safe_int", default=0),
    f("videoMeta.duration", "duration_seconds", "INT64", "safe_int"),
    f("musicMeta.musicId", "music_id", "STRING"),
    f("musicMeta.musicName", "music_title", "STRING"),
    f("isAd", "is_ad", "BOOL", default=False),
)

COMPUTED = (
    c("total_engagement", "INT64", "sum_tiktok_engagement"),
    c("engagement_rate", "FLOAT64", "calculate_tiktok_engagement_rate"),
    c("data_quality_score", "FLOAT64", "calculate_tiktok_data_quality"),
)

SPEC = register_spec(MappingSpec(
    platform="tiktok", version="minimal", id_source="id", fields=FIELDS, computed=COMPUTED,
    required=("video_id", "video_url", "date_posted"), min_quality=0.3))
