"""Hashtag, mention and keyword lists from raw JSON arrays.

Arrays may mix objects, strings, numbers and nulls; these functions keep the
order and repeats of the usable elements and drop the rest.  A missing or
non-array value gives an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.jsonvals import array_elements, as_text, is_object, is_string, member, string_value
from postlens.functions.text import strip_whitespace


def _empty() -> Column:
    return F.array().cast("array<string>")


def _strip_prefix(s: Column, prefix: str) -> Column:
    return F.regexp_replace(s, "^" + prefix + "+", "")


def normalize_hashtags(v: Column) -> Column:
    """String elements lose leading '#', are lower-cased and trimmed; empties and non-strings are dropped."""
    cleaned = F.transform(F.filter(array_elements(v), lambda e: is_string(e)),
                          lambda e: strip_whitespace(F.lower(_strip_prefix(string_value(e), "#"))))
    return F.coalesce(F.filter(cleaned, lambda s: s != F.lit("")), _empty())


def normalize_keywords(v: Column) -> Column:
    """String elements are trimmed and lower-cased; empties and non-strings are dropped."""
    cleaned = F.transform(F.filter(array_elements(v), lambda e: is_string(e)),
                          lambda e: F.lower(strip_whitespace(string_value(e))))
    return F.coalesce(F.filter(cleaned, lambda s: s != F.lit("")), _empty())


def _names(v: Column, first_key: str, second_key: str) -> Column:
    """(from_object, name) per usable element: an object's first key, else its second; a string itself."""
    def pick(e: Column) -> Column:
        first = member(e, first_key)
        from_obj = F.when(first.isNotNull(), as_text(first)).otherwise(
            F.coalesce(as_text(member(e, second_key)), F.lit("")))
        return (F.when(is_object(e), F.struct(F.lit(True).alias("obj"), from_obj.alias("name")))
                .when(is_string(e), F.struct(F.lit(False).alias("obj"), string_value(e).alias("name"))))

    picked = F.transform(array_elements(v), pick)
    kept = F.filter(picked, lambda p: p.isNotNull() & (~p["obj"] | (F.coalesce(p["name"], F.lit("")) != F.lit(""))))
    return kept


def extract_hashtag_names(v: Column) -> Column:
    """Objects give ``name`` (or ``text`` when absent), strings themselves; leading '#' removed, lower-cased."""
    return F.coalesce(F.transform(_names(v, "name", "text"), lambda p: F.lower(_strip_prefix(p["name"], "#"))), _empty())


def extract_mention_names(v: Column) -> Column:
    """Objects give ``username`` (or ``name`` when absent), strings themselves; leading '@' removed, case kept."""
    return F.coalesce(F.transform(_names(v, "username", "name"), lambda p: _strip_prefix(p["name"], "@")), _empty())
