"""Column-level building blocks: every function takes and returns ``Column``s.

They are built from Spark's native expressions (regular expressions, variant
access, higher-order array functions), so they stay inside whole-stage code
generation and never call Python per row.
"""

from postlens.functions.jsonvals import (
    as_text, is_array, is_null_value, is_object, is_string, json_to_string, member, string_value,
    variant_path,
)
from postlens.functions.text import clean_text, collapse_whitespace, strip_whitespace, truncate_text
from postlens.functions.numbers import safe_float, safe_int
from postlens.functions.times import parse_post_timestamp, upload_date
from postlens.functions.tags import (
    extract_hashtag_names, extract_mention_names, normalize_hashtags, normalize_keywords,
)
from postlens.functions.durations import duration_seconds, is_short
