"""Posting-time parsing.

``parse_post_timestamp`` turns the raw text into an instant: ISO-8601
date-times (``Z``, an offset, or no zone meaning UTC), epoch-second digit
strings and bare ``yyyy-MM-dd`` dates (midnight UTC).  Anything else is NULL.

``upload_date`` is taken from the text itself -- before the first ``T``, else
the first ten characters -- and never shifted by a zone offset; it is
``'unknown'`` unless it is a real calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
DIGITS = r"^\d+$"
#: Largest epoch second Spark timestamps can hold safely (year 9999).
MAX_EPOCH_SECONDS = 253402300799


ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"


def iso_instant(text: Column) -> Column:
    """An ISO-8601 date-time as an instant; without a zone designator it is read as UTC
    (whatever the session time zone is)."""
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def parse_post_timestamp(text: Column) -> Column:
    epoch = text.try_cast("bigint")
    return (F.when(text.rlike(ISO_DATETIME), iso_instant(text))
            .when(text.rlike(DIGITS) & (epoch <= F.lit(MAX_EPOCH_SECONDS)),
                  F.timestamp_seconds(epoch))
            .when(text.rlike(DATE_ONLY) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
                  F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp")))


def upload_date(text: Column) -> Column:
    """'yyyy-MM-dd' of the posting day, or 'unknown'."""
    head = F.when(F.instr(text, "T") > 0, F.substring_index(text, "T", 1)).otherwise(F.substring(text, 1, 10))
    valid = head.rlike(DATE_ONLY) & F.try_to_date(head, "yyyy-MM-dd").isNotNull()
    return F.when(text.isNotNull() & valid, head).otherwise(F.lit("unknown"))


def upload_day(text: Column) -> Column:
    """The upload date as a DATE, NULL when unknown."""
    d = upload_date(text)
    return F.when(d != F.lit("unknown"), F.to_date(d))
