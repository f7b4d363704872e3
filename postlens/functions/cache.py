"""Reuse of built column expressions within one Spark context.

Building a large expression from Python costs one round trip to the JVM per
function call.  Unresolved column expressions do not depend on any
DataFrame, so a builder whose result depends only on fixed column names can
be run once per Spark context and its Columns reused by every later plan.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark import SparkContext

_CACHE: dict[tuple, Any] = {}


def _context_key() -> int:
    sc = SparkContext._active_spark_context
    return id(sc._jsc) if sc is not None else 0


def cached(key: Hashable, build: Callable[[], Any]) -> Any:
    """``build()`` once per active Spark context and ``key``.

    The builder is kept with its result, so objects that it refers to stay alive and their ids, which keys may
    hold, are not given to others.
    """
    full = (_context_key(), key)
    if full not in _CACHE:
        _CACHE[full] = build(), build
    return _CACHE[full][0]
