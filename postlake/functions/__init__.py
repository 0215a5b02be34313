"""Column functions: each takes and returns a Column, so it works in batch and streaming plans alike."""

from postlake.functions.categories import allowed_or_null, outlier, split_list, suggestions
from postlake.functions.counts import expand_suffix, parse_count
from postlake.functions.text import (
    decode_payload,
    day_of,
    hour_of,
    normalized_tags,
    replace_placeholders,
    strip_separator,
    trim_space,
)

__all__ = [
    "allowed_or_null", "day_of", "decode_payload", "expand_suffix", "hour_of", "normalized_tags", "outlier",
    "parse_count", "replace_placeholders", "split_list", "strip_separator", "suggestions", "trim_space",
]
