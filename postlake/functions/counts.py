"""Follower counts: abbreviated text such as 25k, 1.5k or 2M turned into whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.text import trim_space

# Digits with an optional fraction, then an optional k/K (thousand) or m/M (million) suffix.
COUNT_PATTERN = r"^([0-9]{1,12}(?:\.[0-9]{1,6})?)([kKmM]?)$"


def parse_count(c: Column | str) -> Column:
    """Read an abbreviated count as BIGINT; anything that is not a count gives NULL.

    White space at both ends is ignored. The number is multiplied in exact decimal
    arithmetic and rounded down, so '1.2345k' is 1234 and '3000M' is 3000000000.
    Negatives, thousands separators, bare suffixes and words give NULL.
    """
    text = trim_space(F.col(c) if isinstance(c, str) else c)
    matches = text.rlike(COUNT_PATTERN)
    number = F.regexp_extract(text, COUNT_PATTERN, 1).cast("decimal(18,6)")
    suffix = F.lower(F.regexp_extract(text, COUNT_PATTERN, 2))
    factor = (F.when(suffix == "k", F.lit(1000))
              .when(suffix == "m", F.lit(1000000))
              .otherwise(F.lit(1))).cast("decimal(7,0)")
    return F.when(matches, F.floor(number * factor).cast("bigint"))


def expand_suffix(c: Column | str, suffixes: dict[str, str] | None = None) -> Column:
    """Textual suffix expansion of follower counts, as earlier snapshot loads stored them.

    If the text ends with a suffix (tried in the given order, case-sensitive), every
    occurrence of that suffix is replaced; otherwise the text is unchanged.
    """
    col = F.col(c) if isinstance(c, str) else c
    rules = list((suffixes or {"k": "000", "M": "000000"}).items())
    out = None
    for suffix, replacement in rules:
        expanded = F.replace(col, F.lit(suffix), F.lit(replacement))
        out = (F.when(col.endswith(suffix), expanded) if out is None
               else out.when(col.endswith(suffix), expanded))
    return out.otherwise(col)
