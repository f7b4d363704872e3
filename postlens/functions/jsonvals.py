"""Access to raw JSON values held as Spark ``VARIANT``.

Raw posts are parsed once into a variant column.  A missing member reads as
SQL NULL while a JSON ``null`` reads as a variant null, so "absent" and
"null" stay distinguishable where the mapping rules need it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIMPLE_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def variant_path(dotted: str) -> str:
    """Turn a dotted member path (``authorMeta.commerceUserInfo.category``) into a variant path."""
    if not dotted:
        return "$"
    parts = []
    for key in dotted.split("."):
        if _SIMPLE_KEY.match(key):
            parts.append("." + key)
        else:
            parts.append('["' + key.replace('"', '\\"') + '"]')
    return "$" + "".join(parts)


def member(v: Column, dotted: str) -> Column:
    """The sub-value at a dotted path: SQL NULL when absent, variant null for JSON null."""
    return F.try_variant_get(v, variant_path(dotted), "variant")


def kind(v: Column) -> Column:
    """Variant type name of a value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object.  Casting to a one-field struct only succeeds for objects."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<`__obj`:variant>").isNotNull(), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_null_value(v: Column) -> Column:
    """True when the value is absent or a JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def string_value(v: Column) -> Column:
    """The text of a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """A value as text: strings as themselves, other scalars and containers as JSON text, null as NULL."""
    return (F.when(is_null_value(v), F.lit(None).cast("string"))
            .when(is_string(v), F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def json_to_string(v: Column) -> Column:
    """Serialise a nested value for a JSON-text column; absent or null gives ''."""
    return F.coalesce(as_text(v), F.lit(""))


def array_elements(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def present(c: Column) -> Column:
    """Python-style presence of a typed value: not null and not ''."""
    return c.isNotNull() & (c.cast("string") != F.lit(""))
