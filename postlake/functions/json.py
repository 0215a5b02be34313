"""Serialising rows as JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII-only output (other characters as \uXXXX escapes, surrogate pairs beyond the
# basic plane) and NULL fields written as null rather than left out.
ASCII_JSON = {"writeNonAsciiCharacterAsCodePoint": "true", "ignoreNullFields": "false"}


def to_messages(columns: Sequence[str | Column]) -> Column:
    """One JSON object per row holding the given columns under their own names."""
    return F.to_json(F.struct(*columns), ASCII_JSON)
