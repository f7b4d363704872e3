"""Media found in raw posts: listing, classification, download planning and tracking ids.

Each post's items are built as one ``array<struct>`` with higher-order
functions and exploded once, so listing media never shuffles.  Per-crawl
summaries aggregate per-post counts (``size(filter(items, ...))``) without
exploding, which keeps posts without media in the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.cache import cached
from postlens.functions.durations import duration_seconds
from postlens.functions.jsonvals import array_elements, as_text, is_object, member
from postlens.functions.numbers import safe_int

ITEM_TYPE = "struct<type:string,media_id:string,url:string,thumbnail_url:string,duration:double>"
#: URL fragments that mark a Facebook attachment as a photo.
PHOTO_URL_MARKERS = (".jpg", ".jpeg", ".png", ".gif", ".webp", ".bmp", "scontent.", "fbcdn.net", "/photos/",
                     "/profile_image/", "/cover_photo/", "/photo.php")
#: File extensions recognised in media URLs, in the order they are looked for.
EXTENSIONS = (("mp4", ".mp4"), ("jpg", ".jpg"), ("jpeg", ".jpg"), ("png", ".png"), ("gif", ".gif"),
              ("webp", ".webp"))


def _present_text(v: Column) -> Column:
    """Text of a raw value when it is neither null nor ''."""
    t = as_text(v)
    return F.when(t != F.lit(""), t)


def _item(type_: str, media_id: Column, url: Column, thumbnail: Column | None = None,
          duration: Column | None = None) -> Column:
    return F.struct(F.lit(type_).alias("type"), media_id.cast("string").alias("media_id"),
                    url.cast("string").alias("url"),
                    (thumbnail if thumbnail is not None else F.lit(None)).cast("string").alias("thumbnail_url"),
                    (duration if duration is not None else F.lit(None)).cast("double").alias("duration"))


def _when_url(url: Column, item: Column) -> Column:
    return F.when(url.isNotNull(), item)


def facebook_items(post: Column) -> Column:
    def attachment(e: Column, i: Column) -> Column:
        mid = F.coalesce(as_text(member(e, "id")), F.concat(F.lit("fb_attach_"), i.cast("string")))
        video_url = _present_text(member(e, "video_url"))
        url = _present_text(member(e, "url"))
        kind = F.lower(as_text(member(e, "type")))
        length = F.try_variant_get(member(e, "video_length"), "$", "double") / F.lit(1000.0)
        return (F.when(~is_object(e), F.lit(None).cast(ITEM_TYPE))
                .when(video_url.isNotNull(), _item("video", mid, video_url, as_text(member(e, "url")), length))
                .when(kind.isin("photo", "image") & url.isNotNull(), _item("image", mid, url)))

    attachments = F.filter(F.transform(array_elements(member(post, "attachments")), attachment),
                           lambda x: x.isNotNull())
    logo = _present_text(member(post, "page_logo"))
    image = _present_text(member(post, "post_image"))
    extra = F.array_compact(F.array(_when_url(logo, _item("profile_image", F.lit("page_logo"), logo)),
                                    _when_url(image, _item("image", F.lit("post_featured_image"), image))))
    return F.concat(F.coalesce(attachments, F.array().cast(f"array<{ITEM_TYPE}>")), extra)


def tiktok_items(post: Column) -> Column:
    vid = F.coalesce(as_text(member(post, "id")), F.lit("unknown"))
    author = F.coalesce(as_text(member(post, "authorMeta.id")), F.lit("unknown"))
    video = F.coalesce(_present_text(member(post, "webVideoUrl")), _present_text(member(post, "video_url")))
    cover = F.coalesce(_present_text(member(post, "videoMeta.coverUrl")), _present_text(member(post, "videoMeta.cover")))
    avatar = _present_text(member(post, "authorMeta.avatar"))
    return F.array_compact(F.array(
        _when_url(video, _item("video", vid, video, None, safe_int(member(post, "videoMeta.duration")))),
        _when_url(cover, _item("thumbnail", F.concat(vid, F.lit("_cover")), cover)),
        _when_url(avatar, _item("profile_image", F.concat(author, F.lit("_avatar")), avatar))))


def youtube_items(post: Column) -> Column:
    vid = F.coalesce(_present_text(member(post, "id")), _present_text(member(post, "video_id")), F.lit("unknown"))
    channel = F.coalesce(as_text(member(post, "channelId")), F.lit("unknown"))
    video = F.coalesce(_present_text(member(post, "url")), _present_text(member(post, "video_url")))
    thumb = F.coalesce(_present_text(member(post, "thumbnailUrl")), _present_text(member(post, "thumbnail")))
    avatar = F.coalesce(_present_text(member(post, "channelAvatarUrl")),
                        _present_text(member(post, "channel_metadata.avatar_url")))
    banner = F.coalesce(_present_text(member(post, "channelBannerUrl")),
                        _present_text(member(post, "channel_metadata.banner_url")))
    seconds = duration_seconds(as_text(member(post, "duration")))
    return F.array_compact(F.array(
        _when_url(video, _item("video", vid, video, None, seconds)),
        _when_url(thumb, _item("thumbnail", F.concat(vid, F.lit("_thumbnail")), thumb)),
        _when_url(avatar, _item("profile_image", F.concat(channel, F.lit("_avatar")), avatar)),
        _when_url(banner, _item("banner_image", F.concat(channel, F.lit("_banner")), banner))))


def media_item_array(post: Column, platform: Column) -> Column:
    """All media items of a raw post, in extraction order; empty for other platforms."""
    return (F.when(platform == F.lit("facebook"), facebook_items(post))
            .when(platform == F.lit("tiktok"), tiktok_items(post))
            .when(platform == F.lit("youtube"), youtube_items(post))
            .otherwise(F.array().cast(f"array<{ITEM_TYPE}>")))


def post_id_of(post: Column, platform: Column) -> Column:
    return (F.when(platform == F.lit("facebook"),
                   F.coalesce(_present_text(member(post, "post_id")), _present_text(member(post, "id"))))
            .when(platform == F.lit("tiktok"), as_text(member(post, "id")))
            .when(platform == F.lit("youtube"),
                  F.coalesce(_present_text(member(post, "id")), _present_text(member(post, "video_id")))))


def with_items(posts: DataFrame) -> DataFrame:
    """Add ``items`` (array of media structs) and ``post_id`` to raw posts with a ``platform``."""
    items, post_id = cached("media-items", lambda: (media_item_array(F.col("post"), F.col("platform")),
                                                     post_id_of(F.col("post"), F.col("platform"))))
    return posts.withColumns({"items": items, "post_id": post_id})


def explode_items(posts_with_items: DataFrame, keep: list[str]) -> DataFrame:
    """One row per media item, numbered by ``item_pos`` within its post."""
    return (posts_with_items.select(*keep, "post_id", F.posexplode("items").alias("item_pos", "item"))
            .select(*keep, F.col("item_pos").cast("int").alias("item_pos"), "post_id", "item.*"))


def classify_facebook_attachments(post: Column) -> Column:
    """Videos and photos among a Facebook post's attachments, as a struct of counts, flags and URLs."""
    def label(e: Column) -> Column:
        kind = F.lower(as_text(member(e, "type")))
        video_url = _present_text(member(e, "video_url"))
        url = as_text(member(e, "url"))
        lower_url = F.lower(F.coalesce(url, F.lit("")))
        photo_hint = F.lit(False)
        for marker in PHOTO_URL_MARKERS:
            photo_hint = photo_hint | lower_url.contains(marker)
        is_video = (F.coalesce(kind == F.lit("video"), F.lit(False)) | video_url.isNotNull()
                    | F.lower(F.coalesce(as_text(member(e, "attachment_url")), F.lit(""))).contains("video"))
        is_photo = F.coalesce(kind.isin("photo", "image"), F.lit(False)) | photo_hint
        return (F.when(~is_object(e), F.lit(None))
                .when(is_video, F.struct(F.lit("video").alias("kind"), F.coalesce(video_url, url).alias("url")))
                .when(is_photo, F.struct(F.lit("photo").alias("kind"), url.alias("url"))))

    labelled = F.filter(F.transform(array_elements(member(post, "attachments")), label), lambda x: x.isNotNull())
    labelled = F.coalesce(labelled, F.array().cast("array<struct<kind:string,url:string>>"))
    videos = F.filter(labelled, lambda x: x["kind"] == F.lit("video"))
    photos = F.filter(labelled, lambda x: x["kind"] == F.lit("photo"))
    return F.struct(
        F.size(videos).cast("bigint").alias("video_count"),
        F.size(photos).cast("bigint").alias("image_count"),
        (F.size(videos) > 0).alias("has_video"),
        (F.size(photos) > 0).alias("has_image"),
        F.try_element_at(photos, F.lit(1))["url"].alias("first_image_url"),
        F.concat(F.filter(F.transform(videos, lambda x: x["url"]), lambda u: u.isNotNull()),
                 F.filter(F.transform(photos, lambda x: x["url"]), lambda u: u.isNotNull())).alias("media_urls"),
        F.transform(videos, lambda x: x["url"]).alias("video_urls"),
        F.transform(photos, lambda x: x["url"]).alias("image_urls"))


def file_extension(url: Column, type_: Column) -> Column:
    lower = F.lower(F.coalesce(url, F.lit("")))
    out = F.when(type_ == F.lit("video"), F.lit(".mp4")).otherwise(F.lit(".jpg"))
    for needle, ext in reversed(EXTENSIONS):
        out = F.when(lower.contains(needle), F.lit(ext)).otherwise(out)
    return out


def unknown_if_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("unknown"))


def dated_path(prefix: Column, platform: Column, competitor: Column, brand: Column, category: Column,
               upload_date: Column) -> Column:
    """``<prefix>/<platform>/competitor=/brand=/category=/year=/month=/day=/``, dated by a yyyy-MM-dd string."""
    known = upload_date != F.lit("unknown")
    year = F.when(known, F.substring(upload_date, 1, 4)).otherwise(F.lit("unknown"))
    month = F.when(known, F.substring(upload_date, 6, 2)).otherwise(F.lit("unknown"))
    day = F.when(known, F.substring(upload_date, 9, 2)).otherwise(F.lit("unknown"))
    return F.concat(prefix, F.lit("/"), unknown_if_null(platform), F.lit("/competitor="), unknown_if_null(competitor),
                    F.lit("/brand="), unknown_if_null(brand), F.lit("/category="), unknown_if_null(category),
                    F.lit("/year="), year, F.lit("/month="), month, F.lit("/day="), day, F.lit("/"))


def tracking_media_id(crawl_id: Column, post_id: Column, type_: Column, url: Column) -> Column:
    """``<crawl>_<post>_<type>_<first 8 hex of md5(url)>``: stable across repeats of the same item."""
    return F.concat_ws("_", crawl_id, post_id, type_, F.substring(F.md5(F.encode(url, "UTF-8")), 1, 8))


def sequence_within(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket: Column,
                    name: str = "seq") -> DataFrame:
    """``row_number`` within groups, computed without sending a whole group to one task.

    Rows are first numbered inside (group, bucket) -- ``bucket`` must be
    monotone in the ordering, e.g. ``line_no div N`` -- and then shifted by the
    row counts of the group's earlier buckets.  A hot group is therefore
    spread over as many window partitions as it has buckets, and only the
    small per-bucket count table is windowed per group.
    """
    b = df.withColumn("__bucket", bucket)
    counts = b.groupBy(*group_cols, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "__bucket", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    local = Window.partitionBy(*group_cols, "__bucket").orderBy(*order_cols)
    numbered = b.withColumn("__local", F.row_number().over(local))
    return (numbered.join(offsets, [*group_cols, "__bucket"])
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
            .drop("__bucket", "__offset", "__local"))


def batch_priority(videos: Column, items: Column) -> Column:
    return F.when((videos / items > 0.5) | (items > 50), F.lit("high")).otherwise(F.lit("normal"))


def batch_timeout(items: Column) -> Column:
    return F.least(F.lit(60) + F.lit(30) * items, F.lit(1800)).cast("bigint")


def media_group(type_: Column) -> Column:
    return (F.when(type_ == F.lit("video"), F.lit("videos"))
            .when(type_ == F.lit("thumbnail"), F.lit("thumbnails"))
            .when(type_ == F.lit("profile_image"), F.lit("profile_images"))
            .when(type_ == F.lit("banner_image"), F.lit("banner_images"))
            .otherwise(F.lit("images")))
