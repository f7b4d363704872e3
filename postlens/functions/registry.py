"""Named preprocessing and computed-field functions that specs refer to.

A preprocessing function maps a :class:`Value` (a column plus what it holds:
``"variant"`` for a raw JSON value, else a Spark type name) to a new Value.  A
computed-field function receives a :class:`ComputeContext` giving the raw post
and the mapped columns, and returns a Column.  Table-level computations (such
as lexicon lookups) receive the whole mapped DataFrame.

Users extend a registry with :meth:`FunctionRegistry.register_preprocessing`
and :meth:`FunctionRegistry.register_computation`; any Column-returning
function fits, including a ``pandas_udf``.  Unknown names are reported when a
spec is bound to a registry, never silently skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import jsonvals as J
from postlens.functions import structured as S
from postlens.functions import tags as T
from postlens.functions.durations import duration_seconds, is_short
from postlens.functions.numbers import safe_float, safe_int
from postlens.functions.text import clean_text, collapse_whitespace
from postlens.functions.times import parse_post_timestamp, upload_day


class Value(NamedTuple):
    col: Column
    kind: str  # "variant" or a Spark SQL type name


@dataclass
class ComputeContext:
    raw: Column
    columns: tuple[str, ...]
    accessed: set[str] = field(default_factory=set)

    def col(self, name: str) -> Column:
        """A mapped column, or NULL when the spec does not produce it (yet)."""
        self.accessed.add(name)
        return F.col(name) if name in self.columns else F.lit(None)


PreprocessFn = Callable[[Value], Value]
ComputeFn = Callable[[ComputeContext], Column]
TableComputeFn = Callable[..., DataFrame]


def _text_step(fn: Callable[[Column], Column]) -> PreprocessFn:
    """A text step: strings are transformed, null or absent gives '', other JSON values fail (NULL)."""
    def step(value: Value) -> Value:
        if value.kind == "variant":
            v = value.col
            out = (F.when(J.is_null_value(v), fn(F.lit("")))
                   .when(J.is_string(v), fn(J.string_value(v))))
            return Value(out, "string")
        return Value(fn(F.coalesce(value.col.cast("string"), F.lit(""))), "string")
    return step


def _variant_step(fn: Callable[[Column], Column], kind: str) -> PreprocessFn:
    def step(value: Value) -> Value:
        if value.kind != "variant":
            raise TypeError(f"step expects a raw JSON value, got {value.kind}")
        return Value(fn(value.col), kind)
    return step


def _text_of(value: Value) -> Column:
    return J.as_text(value.col) if value.kind == "variant" else value.col.cast("string")


BUILTIN_PREPROCESSING: dict[str, PreprocessFn] = {
    "clean_text": _text_step(clean_text),
    "clean_username": _text_step(collapse_whitespace),
    "remove_extra_whitespace": _text_step(collapse_whitespace),
    "normalize_hashtags": _variant_step(T.normalize_hashtags, "array<string>"),
    "normalize_keywords": _variant_step(T.normalize_keywords, "array<string>"),
    "extract_hashtag_names": _variant_step(T.extract_hashtag_names, "array<string>"),
    "extract_mention_names": _variant_step(T.extract_mention_names, "array<string>"),
    "parse_iso_timestamp": lambda v: Value(parse_post_timestamp(_text_of(v)), "timestamp"),
    "extract_date_only": lambda v: Value(upload_day(_text_of(v)), "date"),
    "safe_int": _variant_step(safe_int, "bigint"),
    "safe_float": _variant_step(safe_float, "double"),
    "parse_reaction_types": _variant_step(S.parse_reactions, S.REACTION_TYPE),
    "parse_attachments": _variant_step(S.parse_attachments, S.ATTACHMENT_TYPE),
    "extract_address_from_about": _variant_step(S.extract_address, "string"),
    "parse_description_links": _variant_step(S.parse_links, S.LINK_TYPE),
    "json_to_string": _variant_step(J.json_to_string, "string"),
}


def _n(c: Column) -> Column:
    """A count read as Python ``x or 0``."""
    return F.coalesce(c, F.lit(0))


def _body(ctx: ComputeContext) -> Column:
    """First of post_content and description that is neither null nor ''."""
    return F.coalesce(*[F.when(J.present(ctx.col(n)), ctx.col(n)) for n in ("post_content", "description")])


def attachment_codes(raw_attachments: Column) -> Column:
    """One letter per attachment element, in order: V video, I photo/image, O other, B unreadable.

    An element is unreadable when it is not an object or its ``type`` is present
    but not a string; a scan for videos or images stops at such an element.
    """
    codes = F.transform(J.array_elements(raw_attachments), lambda e: (
        F.when(~J.is_object(e), F.lit("B"))
        .when(J.member(e, "type").isNull(), F.lit("O"))
        .when(~J.is_string(J.member(e, "type")), F.lit("B"))
        .when(F.lower(J.string_value(J.member(e, "type"))) == F.lit("video"), F.lit("V"))
        .when(F.lower(J.string_value(J.member(e, "type"))).isin("photo", "image"), F.lit("I"))
        .otherwise(F.lit("O"))))
    return F.coalesce(F.array_join(codes, ""), F.lit(""))


def _attachments(ctx: ComputeContext) -> Column:
    return J.member(ctx.raw, "attachments")


def _points(*pairs: tuple[Column, float]) -> Column:
    total = F.lit(0.0)
    for cond, weight in pairs:
        total = total + F.when(F.coalesce(cond, F.lit(False)), F.lit(weight)).otherwise(F.lit(0.0))
    return total / F.lit(10.0)


def _tiktok_total(ctx):
    return _n(ctx.col("digg_count")) + _n(ctx.col("comment_count")) + _n(ctx.col("share_count"))


def _youtube_total(ctx):
    return _n(ctx.col("like_count")) + _n(ctx.col("comment_count"))


def _rate(total: Column, views: Column) -> Column:
    return F.when(_n(views) > 0, total.cast("double") / views.cast("double")).otherwise(F.lit(0.0))


def _aspect_ratio(ctx: ComputeContext) -> Column:
    w, h = _n(ctx.col("video_width")), _n(ctx.col("video_height"))
    r = w.cast("double") / h.cast("double")
    return (F.when((w > 0) & (h > 0),
                   F.when(r.between(0.55, 0.58), F.lit("9:16"))
                   .when(r.between(1.75, 1.80), F.lit("16:9"))
                   .when(r.between(0.98, 1.02), F.lit("1:1"))
                   .otherwise(F.concat_ws(":", w.cast("string"), h.cast("string"))))
            .otherwise(F.lit("unknown")))


def _size_or_zero(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("bigint")


BUILTIN_COMPUTATIONS: dict[str, ComputeFn] = {
    "sum_reactions_by_type": lambda ctx: _n(ctx.col("likes")).cast("bigint"),
    "count_attachments": lambda ctx: F.coalesce(F.size(J.array_elements(_attachments(ctx))), F.lit(0)).cast("bigint"),
    "check_video_attachments": lambda ctx: attachment_codes(_attachments(ctx)).rlike("^[^B]*V"),
    "check_image_attachments": lambda ctx: attachment_codes(_attachments(ctx)).rlike("^[^B]*I"),
    "calculate_text_length": lambda ctx: F.coalesce(F.length(_body(ctx)), F.lit(0)).cast("bigint"),
    "calculate_title_length": lambda ctx: F.coalesce(F.length(ctx.col("title")), F.lit(0)).cast("bigint"),
    "count_hashtags": lambda ctx: _size_or_zero(ctx.col("hashtags")),
    "sum_tiktok_engagement": lambda ctx: _tiktok_total(ctx).cast("bigint"),
    "calculate_tiktok_engagement_rate": lambda ctx: _rate(_tiktok_total(ctx), ctx.col("play_count")),
    "sum_youtube_engagement": lambda ctx: _youtube_total(ctx).cast("bigint"),
    "calculate_youtube_engagement_rate": lambda ctx: _rate(_youtube_total(ctx), ctx.col("view_count")),
    "check_has_music": lambda ctx: J.present(ctx.col("music_id")) | J.present(ctx.col("music_title")),
    "calculate_aspect_ratio": _aspect_ratio,
    "parse_youtube_duration": lambda ctx: duration_seconds(ctx.col("duration")),
    "check_is_youtube_short": lambda ctx: is_short(duration_seconds(ctx.col("duration"))),
    "calculate_data_quality": lambda ctx: _points(
        (J.present(ctx.col("post_content")), 4.0),
        ((_n(ctx.col("likes")) > 0) | (_n(ctx.col("comments")) > 0), 2.0),
        (_n(ctx.col("media_count")) > 0, 2.0),
        (J.present(ctx.col("page_name")), 1.0),
        (ctx.col("date_posted").isNotNull(), 1.0)),
    "calculate_tiktok_data_quality": lambda ctx: _points(
        (J.present(ctx.col("description")), 3.0),
        ((_n(ctx.col("digg_count")) > 0) | (_n(ctx.col("comment_count")) > 0), 3.0),
        (J.present(ctx.col("video_url")) & (_n(ctx.col("duration_seconds")) != 0), 2.0),
        (J.present(ctx.col("author_name")), 1.0),
        (ctx.col("date_posted").isNotNull(), 1.0)),
    "calculate_youtube_data_quality": lambda ctx: _points(
        (J.present(ctx.col("title")), 2.0),
        (J.present(ctx.col("description")), 2.0),
        ((_n(ctx.col("like_count")) > 0) & (_n(ctx.col("view_count")) > 0), 2.5),
        (J.present(ctx.col("thumbnail_url")) & J.present(ctx.col("duration")), 1.5),
        (J.present(ctx.col("channel_name")), 1.0),
        (ctx.col("published_at").isNotNull(), 1.0)),
}

#: Computations that need a whole-table step (a join with the lexicon).
TABLE_COMPUTATIONS = ("detect_language", "calculate_sentiment")


@dataclass
class FunctionRegistry:
    preprocessing: dict[str, PreprocessFn] = field(default_factory=lambda: dict(BUILTIN_PREPROCESSING))
    computations: dict[str, ComputeFn] = field(default_factory=lambda: dict(BUILTIN_COMPUTATIONS))
    table_computations: tuple[str, ...] = TABLE_COMPUTATIONS

    def register_preprocessing(self, name: str, fn: PreprocessFn | Callable[[Column], Column],
                               kind: str | None = None) -> None:
        """Add a preprocessing step.  With ``kind`` given, ``fn`` is a plain Column -> Column
        function applied to the raw value (or the previous step's column) and producing ``kind``."""
        if kind is not None:
            plain = fn
            self.preprocessing[name] = lambda value: Value(plain(value.col), kind)
        else:
            self.preprocessing[name] = fn

    def register_computation(self, name: str, fn: ComputeFn) -> None:
        self.computations[name] = fn

    def functions(self) -> tuple:
        """The registered functions by name; changes when one is replaced."""
        return (*self.preprocessing.items(), *self.computations.items())

    def check(self, spec) -> None:
        """Raise if the spec names a function this registry does not know."""
        unknown = [s for r in spec.fields for s in r.steps if s not in self.preprocessing]
        unknown += [r.computation for r in spec.computed
                    if r.computation not in self.computations and r.computation not in self.table_computations]
        if unknown:
            raise KeyError(f"spec {spec.platform}/{spec.version} names unknown functions: {sorted(set(unknown))}")


DEFAULT_REGISTRY = FunctionRegistry()
