"""Typed records from nested raw arrays (reactions, attachments, about sections, links)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.jsonvals import array_elements, as_text, is_object, member
from postlens.functions.numbers import safe_int

REACTION_TYPE = "array<struct<type:string,count:bigint>>"
ATTACHMENT_TYPE = "array<struct<id:string,type:string,url:string,attachment_url:string>>"
LINK_TYPE = "array<struct<url:string,text:string>>"


def _objects(v: Column) -> Column:
    return F.filter(array_elements(v), lambda e: is_object(e))


def _text_or_empty(e: Column, key: str) -> Column:
    """A member as text: '' when the key is absent, NULL when it is JSON null."""
    m = member(e, key)
    return F.when(m.isNull(), F.lit("")).otherwise(as_text(m))


def parse_reactions(v: Column) -> Column:
    """Reaction objects as ``{type, count}``; count read leniently from ``reaction_count``."""
    parsed = F.transform(_objects(v), lambda e: F.struct(
        as_text(member(e, "type")).alias("type"), safe_int(member(e, "reaction_count")).alias("count")))
    return F.coalesce(parsed, F.array().cast(REACTION_TYPE))


def reactions_sum(reactions: Column) -> Column:
    return F.aggregate(reactions, F.lit(0).cast("bigint"), lambda acc, r: acc + r["count"])


def parse_attachments(v: Column) -> Column:
    """Attachment objects as ``{id, type, url, attachment_url}``; an absent key gives ''."""
    parsed = F.transform(_objects(v), lambda e: F.struct(
        _text_or_empty(e, "id").alias("id"), _text_or_empty(e, "type").alias("type"),
        _text_or_empty(e, "url").alias("url"), _text_or_empty(e, "attachment_url").alias("attachment_url")))
    return F.coalesce(parsed, F.array().cast(ATTACHMENT_TYPE))


def extract_address(v: Column) -> Column:
    """``value`` of the first about section whose type is exactly 'ADDRESS'; '' when there is none."""
    hits = F.filter(_objects(v), lambda e: F.coalesce(as_text(member(e, "type")) == F.lit("ADDRESS"), F.lit(False)))
    first = F.try_element_at(hits, F.lit(1))
    return F.when(first.isNull(), F.lit("")).otherwise(_text_or_empty(first, "value"))


def parse_links(v: Column) -> Column:
    """Link objects with a non-empty url as ``{url, text}``; empty text falls back to the url."""
    pairs = F.transform(_objects(v), lambda e: F.struct(as_text(member(e, "url")).alias("url"),
                                                        as_text(member(e, "text")).alias("text")))
    kept = F.filter(pairs, lambda p: F.coalesce(p["url"], F.lit("")) != F.lit(""))
    out = F.transform(kept, lambda p: F.struct(
        p["url"].alias("url"),
        F.when(F.coalesce(p["text"], F.lit("")) == F.lit(""), p["url"]).otherwise(p["text"]).alias("text")))
    return F.coalesce(out, F.array().cast(LINK_TYPE))
