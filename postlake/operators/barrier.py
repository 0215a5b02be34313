"""Keeping an expensive projection from being evaluated again inside pushed-down filters.

Catalyst pushes a filter below the projection that defines the columns it tests, by
substituting their definitions into the filter. For columns derived from a JSON parse
that means parsing again (and once more per reference) inside the filter. Producing the
columns through a one-row-per-row generator keeps later filters above the projection,
so each row is parsed once whatever is filtered downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with filters on them evaluated after the projection."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
