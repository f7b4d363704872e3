"""Snapshot files read as lines.

A line normally holds one post object, but may hold an array of posts, a
wrapper ``{"posts": [...]}`` or ``{"data": [...]}``, a scalar, or broken JSON.
Each line is parsed once into a variant; array elements are exploded with
their position so that list order survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.cache import cached
from postlens.functions.jsonvals import array_elements, is_object, member

POST_KEY = ("snapshot_path", "line_no", "elem_pos")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify each line and expose its candidate elements.

    Columns: ``snapshot_path, line_no, line_kind`` (bad_json, scalar, array,
    object) and ``elements`` (``array<variant>``, NULL when the line yields
    nothing).
    """
    first, second = cached("snapshot-line-columns", _line_columns)
    return lines.select("snapshot_path", "line_no", *first).select("snapshot_path", "line_no", *second)


def _line_columns():
    v = F.try_parse_json(F.col("line"))
    lead = F.regexp_extract(F.col("line"), r"^[ \t\r\n]*(.)", 1)
    kind = (F.when(F.col("v").isNull(), F.lit("bad_json"))
            .when(F.col("lead") == F.lit("["), F.lit("array"))
            .when(F.col("lead") == F.lit("{"), F.lit("object"))
            .otherwise(F.lit("scalar")))
    posts = member(F.col("v"), "posts")
    data = member(F.col("v"), "data")
    elements = (F.when(kind == F.lit("array"), array_elements(F.col("v")))
                .when((kind == F.lit("object")) & posts.isNotNull(), array_elements(posts))
                .when((kind == F.lit("object")) & data.isNotNull(), array_elements(data))
                .when(kind == F.lit("object"), F.array(F.col("v"))))
    return [v.alias("v"), lead.alias("lead")], [kind.alias("line_kind"), elements.alias("elements")]


def exploded_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of each line, with ``elem_pos`` and whether it is an object.

    ``posexplode_outer`` is used on purpose: with the plain generator the
    optimizer infers a ``size(elements) > 0`` filter and pushes it below the
    projection, which would inline (and re-run) the JSON parse several times
    per line.  Lines without elements give one row with a NULL element, which
    the ``elem_pos`` test drops.
    """
    return (parsed.select("snapshot_path", "line_no", "line_kind",
                          F.posexplode_outer("elements").alias("elem_pos", "post"))
            .where(F.col("elem_pos").isNotNull())
            .select("snapshot_path", "line_no", F.col("elem_pos").cast("int").alias("elem_pos"), "post",
                    is_object(F.col("post")).alias("is_object")))


def raw_posts(lines: DataFrame) -> DataFrame:
    """Post objects of snapshot lines: ``snapshot_path, line_no, elem_pos, post`` (variant)."""
    return (exploded_elements(parse_lines(lines)).where(F.col("is_object"))
            .select(*POST_KEY, "post"))


def read_snapshots(lines: DataFrame) -> DataFrame:
    """Post objects as JSON text, keyed by file, line and element position."""
    return raw_posts(lines).select(*POST_KEY, F.to_json("post").alias("post"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Line-level content that is not a post: broken JSON, scalars and non-object elements."""
    parsed = parse_lines(lines)
    whole = (parsed.where(F.col("line_kind").isin("bad_json", "scalar"))
             .select("snapshot_path", "line_no", F.lit(None).cast("int").alias("elem_pos"),
                     F.when(F.col("line_kind") == F.lit("bad_json"), F.lit("bad_json"))
                     .otherwise(F.lit("not_object")).alias("reason")))
    elements = (exploded_elements(parsed).where(~F.col("is_object"))
                .select("snapshot_path", "line_no", "elem_pos", F.lit("not_object").alias("reason")))
    return whole.unionByName(elements)
