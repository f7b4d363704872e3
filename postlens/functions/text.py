"""Text cleaning with Unicode-aware regular expressions.

Whitespace is the Unicode ``White_Space`` property plus the information
separators U+001C-U+001F.  Spark's ``trim`` strips only U+0020, so runs are
collapsed to single spaces before trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters treated as whitespace.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
#: Characters that survive cleaning: Unicode letters and numbers, '_', space and .!?,;:-()[]{}"'@#
KEEP_CLASS = r"""[^\p{L}\p{N}_ .!?,;:()\[\]{}"'@#-]"""


def collapse_whitespace(s: Column) -> Column:
    """Strip, and replace each whitespace run with one space.  NULL gives ''."""
    collapsed = F.regexp_replace(s, WHITESPACE_CLASS + "+", " ")
    return F.coalesce(F.trim(collapsed), F.lit(""))


def strip_whitespace(s: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, keeping inner runs."""
    return F.regexp_replace(s, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def clean_text(s: Column) -> Column:
    """Collapse whitespace, delete characters outside the kept set, then collapse again."""
    return collapse_whitespace(F.regexp_replace(collapse_whitespace(s), KEEP_CLASS, ""))


def truncate_text(s: Column, max_length: int) -> Column:
    """Text longer than ``max_length`` code points becomes its prefix plus '...'."""
    return F.when(F.length(s) > F.lit(max_length),
                  F.concat(F.substring(s, 1, max_length), F.lit("..."))).otherwise(s)
