"""Lenient numeric reads of raw JSON values.

A JSON integer is itself, a fractional number truncates toward zero, booleans
are 1 and 0, a string of optional sign and digits (spaces around allowed) is
that integer; anything else -- other strings, null, absent, arrays, objects --
reads as 0.  Variant casts implement exactly this without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_int(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "bigint"), F.lit(0).cast("bigint"))


def safe_float(v: Column) -> Column:
    """Like :func:`safe_int` but as double; decimal strings ('4.1') are read too."""
    return F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0).cast("double"))

