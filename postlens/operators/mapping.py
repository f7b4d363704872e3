"""Spec-driven mapping of raw posts to typed post tables.

For every field rule, in order: read the dotted source path, run the
preprocessing steps, validate (a failing value becomes the rule's default, else
NULL), truncate to the maximum length, and cast to the column type.  Computed
fields follow in spec order and may read earlier columns.  All of it compiles
to a few projections over the parsed variant.

Posts of several platforms are mapped together: each column then takes the rule
of the post's own platform, so every post is read and parsed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import jsonvals as J
from postlens.functions.cache import cached
from postlens.functions.registry import DEFAULT_REGISTRY, ComputeContext, FunctionRegistry, Value
from postlens.functions.text import WHITESPACE_CLASS, truncate_text
from postlens.functions.times import iso_instant, parse_post_timestamp, upload_day
from postlens.operators.language import with_language
from postlens.specs import ComputedRule, FieldRule, MappingSpec

#: Spec column types and their Spark types.
SPARK_TYPES = {
    "STRING": "string", "INT64": "bigint", "FLOAT64": "double", "BOOL": "boolean",
    "TIMESTAMP": "timestamp", "DATE": "date", "ARRAY<STRING>": "array<string>", "JSON": "string",
}
#: Columns every mapped table starts with.
CORE_COLUMNS = ("id", "crawl_id", "snapshot_id", "platform", "competitor", "brand", "category", "crawl_date",
                "processed_date", "schema_version", "processing_version", "data_quality_score")
CONTEXT_COLUMNS = ("crawl_id", "snapshot_id", "platform", "competitor", "brand", "category", "crawl_date")
PROCESSING_VERSION = "1.0.0"
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _as_of_literal(as_of) -> Column:
    """The run's reference time as a timestamp; naive values and zone-less text are UTC."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(as_of.isoformat() + "Z").cast("timestamp")
    if isinstance(as_of, dt.date):
        return F.lit(as_of.isoformat() + "T00:00:00Z").cast("timestamp")
    return iso_instant(F.lit(str(as_of)))


def _passes(rule: str, value: Value) -> Column:
    """Validation of a (preprocessed) value.  NULL always fails; an unknown rule passes non-null values."""
    if value.kind == "variant":
        text = J.string_value(value.col)
        not_null = ~J.is_null_value(value.col)
    elif value.kind == "string":
        text = value.col
        not_null = value.col.isNotNull()
    else:
        text = F.lit(None).cast("string")
        not_null = value.col.isNotNull()
    if rule == "non_empty_string":
        ok = F.regexp_replace(text, WHITESPACE_CLASS + "+", "") != F.lit("")
    elif rule == "url_format":
        ok = text.startswith("http://") | text.startswith("https://")
    elif rule == "email_format":
        ok = text.contains("@") & text.contains(".")
    else:
        ok = not_null
    return F.coalesce(ok & not_null, F.lit(False))


def _to_type(value: Value, spark_type: str) -> Column:
    if value.kind == "variant":
        v = value.col
        if spark_type == "string":
            return J.as_text(v)
        if spark_type == "timestamp":
            return parse_post_timestamp(J.as_text(v))
        if spark_type == "date":
            return upload_day(J.as_text(v))
        return F.try_variant_get(v, "$", spark_type)
    if value.kind == spark_type:
        return value.col
    return value.col.try_cast(spark_type)


def preprocessed(rule: FieldRule, raw: Column, registry: FunctionRegistry, source: Column | None = None) -> Value:
    """The rule's value after its preprocessing steps, before validation.

    ``source`` is the already-extracted raw value at the rule's path, when the
    caller has one; otherwise it is read from ``raw``.
    """
    value = Value(source if source is not None else J.member(raw, rule.source), "variant")
    for step in rule.steps:
        value = registry.preprocessing[step](value)
    return value


def field_expression(rule: FieldRule, raw: Column, registry: FunctionRegistry = DEFAULT_REGISTRY,
                     source: Column | None = None) -> Column:
    spark_type = SPARK_TYPES.get(rule.type.upper(), "string")
    value = preprocessed(rule, raw, registry, source)
    out = _to_type(value, spark_type)
    if rule.validation:
        default = F.lit(rule.default).cast(spark_type) if rule.default is not None else F.lit(None).cast(spark_type)
        out = F.when(_passes(rule.validation, value), out).otherwise(default)
    if rule.max_length and spark_type == "string":
        out = truncate_text(out, rule.max_length)
    return out


def by_platform(options: dict[str | None, Column]) -> Column:
    """The option of the post's own platform, null if it has none.  A single option for None holds for every platform."""
    if None in options:
        return options[None]
    (first, column), *others = options.items()
    chosen = F.when(F.col("platform") == F.lit(first), column)
    for platform, column in others:
        chosen = chosen.when(F.col("platform") == F.lit(platform), column)
    return chosen


def _compiled_fields(specs: dict[str | None, MappingSpec], registry: FunctionRegistry, src_col: dict[str, str]) -> dict[str, Column]:
    """Column expressions of all mapped fields, by target.

    The expressions only refer to the extracted ``__src<i>`` columns by name, so
    the same unresolved expressions serve every DataFrame the specs are applied
    to; building them is the costly part of planning a mapping.
    """
    options: dict[str, dict[str | None, Column]] = {}
    for platform, spec in specs.items():
        for rule in spec.fields:
            of_target = options.setdefault(rule.target, {})
            if platform not in of_target:
                of_target[platform] = field_expression(rule, F.col("__raw"), registry, F.col(src_col[rule.source]))
    return {target: by_platform(of_target) for target, of_target in options.items()}


def _computed_layers(specs: dict[str | None, MappingSpec], registry: FunctionRegistry, columns: list[str]) -> list[dict[str, Column]]:
    """Computed-field expressions grouped so that each layer reads only columns of earlier stages."""
    pending: dict[str, dict[str | None, ComputedRule]] = {}
    for platform, spec in specs.items():
        for rule in spec.computed:
            if rule.computation not in registry.table_computations:
                pending.setdefault(rule.target, {})[platform] = rule
    spec_columns = set().union(*(spec.columns for spec in specs.values()))
    layers = []
    available = list(columns)
    while pending:
        layer: dict[str, Column] = {}
        for target, rules in pending.items():
            options, accessed = {}, set()
            for platform, rule in rules.items():
                own = tuple(c for c in available if c in specs[platform].columns or c not in spec_columns)
                ctx = ComputeContext(F.col("__raw"), own)
                options[platform] = registry.computations[rule.computation](ctx).cast(SPARK_TYPES.get(rule.type.upper(), "string"))
                accessed |= ctx.accessed & specs[platform].columns
            # what one platform computes, another may have read from its posts
            options |= {platform: F.col(target) for platform, spec in specs.items()
                        if platform not in options and target in available and target in spec.columns}
            if not accessed & (pending.keys() - set(available)) - {target}:
                layer[target] = by_platform(options)
        if not layer:
            raise ValueError(f"computed fields depend on each other in a cycle: {', '.join(pending)}")
        layers.append(layer)
        available.extend(layer)
        pending = {target: rules for target, rules in pending.items() if target not in layer}
    return layers


def map_records(posts: DataFrame, spec: MappingSpec | Iterable[MappingSpec], *, lexicon: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                key_cols: Sequence[str] = ("snapshot_path", "line_no", "elem_pos"), post_col: str = "post",
                registry: FunctionRegistry = DEFAULT_REGISTRY, keep_scores: bool = False, keep_post: bool = False) -> DataFrame:
    """Map raw posts (``key_cols``, ``post`` variant and crawl context columns) with a spec, or each with that of its platform.

    The result has the key columns, the 12 core columns, the mapped targets in
    spec order and the computed columns in spec order (a name already present
    is not repeated).  Language and sentiment need ``lexicon``; without it they
    are left out.  ``keep_scores`` also keeps the lexicon ``hits`` and
    ``scored_tokens`` behind them, ``keep_post`` the raw post.

    With several specs, posts of other platforms are left out, the result has the columns of all specs, and a column is null for
    platforms that don't have it.  Columns of one name must have one type.
    """
    if isinstance(spec, MappingSpec):
        specs: dict[str | None, MappingSpec] = {None: spec}
    else:
        specs = {s.platform: s for s in spec}
        posts = posts.where(F.col("platform").isin(*specs))
    for one in specs.values():
        registry.check(one)
    raw = F.col(post_col)
    sources = list(dict.fromkeys(src for one in specs.values() for src in (*one.mapped_sources, one.id_source)))
    src_col = {src: f"__src{i}" for i, src in enumerate(sources)}
    ctx_cols = [F.col(c) if c in posts.columns else F.lit(None).cast("string").alias(c) for c in CONTEXT_COLUMNS]
    # Stage 1: read every source path once, and only from posts of platforms that map it; later stages refer to these columns.
    readers = {src: [p for p, one in specs.items() if src in (*one.mapped_sources, one.id_source)] for src in sources}

    def source_value(src: str) -> Column:
        value = J.member(raw, src)
        return value if len(readers[src]) == len(specs) else F.when(F.col("platform").isin(*readers[src]), value)

    extracted = posts.select(*[F.col(k) for k in key_cols], *ctx_cols, raw.alias("__raw"),
                             *[source_value(src).alias(name) for src, name in src_col.items()])
    post_key = by_platform({p: J.as_text(F.col(src_col[one.id_source])) for p, one in specs.items()})
    header = [
        *[F.col(k) for k in key_cols],
        F.concat(F.coalesce(post_key, F.lit("")), F.lit("_"), F.col("crawl_id")).alias("id"),
        *[F.col(c) for c in CONTEXT_COLUMNS],
        _as_of_literal(as_of).alias("processed_date"),
        by_platform({p: F.lit(one.version) for p, one in specs.items()}).alias("schema_version"),
        F.lit(PROCESSING_VERSION).alias("processing_version"),
    ]
    built = (tuple((p, one.version, id(one)) for p, one in specs.items()), registry.functions())
    mapped = cached(("spec-fields", *built), lambda: _compiled_fields(specs, registry, src_col))
    targets = list(mapped)
    # Stage 2: preprocess, validate, truncate and type every mapped column.
    stage = extracted.select(*header, "__raw", *(column.alias(target) for target, column in mapped.items()))
    aliases: dict[str, dict[str | None, Column]] = {}
    for p, one in specs.items():
        for target, source in one.aliases.items():
            if all(rule.target != target for rule in one.fields):
                aliases.setdefault(target, {})[p] = F.col(source)
    for target, options in aliases.items():
        copied = by_platform(options)
        stage = stage.withColumn(target, F.coalesce(copied, F.col(target)) if target in targets else copied)
    targets.extend(target for target in aliases if target not in targets)
    # Stage 3: computed columns, added in dependency layers (a layer may read earlier layers).
    layers = cached(("spec-computed", *built, tuple(stage.columns)), lambda: _computed_layers(specs, registry, list(stage.columns)))
    for layer in layers:
        stage = stage.withColumns(layer)
    steps = {rule.target: {} for one in specs.values() for rule in one.computed if rule.computation in registry.table_computations}
    if steps and lexicon is not None:
        for p, one in specs.items():
            for rule in one.computed:
                if rule.target in steps:
                    steps[rule.target][p] = F.col({"detect_language": "__language", "calculate_sentiment": "__sentiment"}[rule.computation])
        body = F.coalesce(*[F.when(J.present(F.col(n)), F.col(n)) for n in ("post_content", "description")
                            if n in stage.columns] or [F.lit(None).cast("string")])
        body = by_platform({p: body for options in steps.values() for p in options})
        scored = with_language(stage, [*key_cols, "crawl_id"], body, lexicon).withColumnsRenamed(
            {"language": "__language", "sentiment_score": "__sentiment"})
        stage = scored.withColumns({target: by_platform(options) for target, options in steps.items()})
    elif steps:
        stage = stage.drop(*steps)
    computed = [rule.target for one in specs.values() for rule in one.computed]
    extra = ["hits", "scored_tokens"] if keep_scores else []
    if keep_post:
        stage = stage.withColumn(post_col, F.col("__raw"))
        extra.append(post_col)
    order = dict.fromkeys([*key_cols, *CORE_COLUMNS, *targets, *computed, *extra])
    return stage.select(*(name for name in order if name in stage.columns))
