"""Declarative field-mapping specs, keyed by platform and version.

Specs are JSON files named ``*_schema_v*.json``; those in ``files/`` come with the library.  A file alone adds a platform.

A spec lists, per output column, the dotted source path in the raw post, the
column type, the preprocessing steps, an optional validation rule, a maximum
length and a default; then the computed columns.  The mapping operator turns
a spec into Spark column expressions once, on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from pathlib import Path

SPEC_FILES = "*_schema_v*.json"
LIBRARY_SPECS = Path(__file__).parent / "files"


@dataclass(frozen=True)
class FieldRule:
    source: str
    target: str
    type: str
    steps: tuple[str, ...] = ()
    validation: str | None = None
    max_length: int | None = None
    default: object = None
    required: bool = False


@dataclass(frozen=True)
class ComputedRule:
    target: str
    type: str
    computation: str


@dataclass(frozen=True)
class MappingSpec:
    platform: str
    version: str
    id_source: str
    fields: tuple[FieldRule, ...]
    computed: tuple[ComputedRule, ...]
    required: tuple[str, ...]
    min_quality: float
    #: extra output columns copied from a mapped column (target -> source column)
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def mapped_sources(self) -> list[str]:
        seen: list[str] = []
        for rule in self.fields:
            if rule.source not in seen:
                seen.append(rule.source)
        return seen

    @property
    def columns(self) -> set[str]:
        """The columns that posts of this spec have of their own."""
        return {rule.target for rule in (*self.fields, *self.computed)} | set(self.aliases)


def f(source, target, type_, *steps, check=None, max_len=None, default=None, required=False) -> FieldRule:
    """Compact constructor used by the spec tables."""
    return FieldRule(source, target, type_, tuple(steps), check, max_len, default, required)


def c(target, type_, computation) -> ComputedRule:
    return ComputedRule(target, type_, computation)


_SPECS: dict[tuple[str, str], MappingSpec] = {}


def register_spec(spec: MappingSpec) -> MappingSpec:
    _SPECS[(spec.platform, spec.version)] = spec
    return spec


def get_spec(platform: str, version: str = "1.0.0") -> MappingSpec:
    """The spec for a platform and version (default ``1.0.0``)."""
    _load_builtin()
    try:
        return _SPECS[(platform, version)]
    except KeyError:
        raise KeyError(f"no mapping spec for platform {platform!r} version {version!r}") from None


def platforms() -> list[str]:
    _load_builtin()
    return sorted({p for p, _ in _SPECS})


def parse_specs(texts: Iterable[str]) -> list[MappingSpec]:
    """Specs from the content of spec files; what isn't JSON or names no platform and version is left out."""
    specs = []
    for text in texts:
        try:
            content = json.loads(text)
        except ValueError:
            continue
        if isinstance(content, dict) and content.get("platform") and content.get("schema_version"):
            specs.append(_spec_of(content))
    return specs


def _spec_of(content: dict) -> MappingSpec:
    platform = content["platform"]
    rules = content.get("validation_rules", {})
    fields = [FieldRule(
        rule["source_field"], rule["target_field"], rule.get("target_type", "STRING"), tuple(rule.get("preprocessing", ())),
        rule.get("validation"), rule.get("max_length"), rule.get("default_value"), rule.get("required", False))
        for group in content.get("field_mappings", {}).values() for rule in group.values()]
    computed = [ComputedRule(rule["target_field"], rule.get("target_type", "STRING"), rule["computation"])
                for rule in content.get("computed_fields", {}).values()]
    return MappingSpec(
        platform, content["schema_version"], content.get("id_field", "post_id" if platform == "facebook" else "id"), tuple(fields),
        tuple(computed), tuple(rules.get("required_fields", ())), rules.get("data_quality_thresholds", {}).get("minimum_score", 0.0),
        content.get("aliases", {}))


def _load_builtin() -> None:
    from postlens.specs import tiktok_minimal  # registers on import

    del tiktok_minimal
    if ("facebook", "1.0.0") not in _SPECS:
        for spec in parse_specs(path.read_text(encoding="utf-8") for path in sorted(LIBRARY_SPECS.glob(SPEC_FILES))):
            register_spec(spec)
