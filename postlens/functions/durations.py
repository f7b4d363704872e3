"""Video duration text to seconds.

Accepted forms are ``PT#H#M#S`` (each part optional, at least one present),
``M:S`` and ``H:M:S``; everything else (empty, bare numbers, malformed text)
is 0 seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DURATION = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$"
MINUTES_SECONDS = r"^(\d+):(\d+)$"
HOURS_MINUTES_SECONDS = r"^(\d+):(\d+):(\d+)$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, idx).try_cast("bigint"), F.lit(0).cast("bigint"))


def duration_seconds(text: Column) -> Column:
    iso = (_part(text, ISO_DURATION, 1) * 3600 + _part(text, ISO_DURATION, 2) * 60
           + _part(text, ISO_DURATION, 3))
    ms = _part(text, MINUTES_SECONDS, 1) * 60 + _part(text, MINUTES_SECONDS, 2)
    hms = (_part(text, HOURS_MINUTES_SECONDS, 1) * 3600 + _part(text, HOURS_MINUTES_SECONDS, 2) * 60
           + _part(text, HOURS_MINUTES_SECONDS, 3))
    return (F.when(text.rlike(ISO_DURATION) & (text != F.lit("PT")), iso)
            .when(text.rlike(MINUTES_SECONDS), ms)
            .when(text.rlike(HOURS_MINUTES_SECONDS), hms)
            .otherwise(F.lit(0).cast("bigint")))


def is_short(seconds: Column) -> Column:
    """A short video runs more than 0 and at most 60 seconds."""
    return (seconds > 0) & (seconds <= 60)
