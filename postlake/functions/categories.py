"""Category rules of the stream table: validate, keep the rejected text, store as a list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.domain import ALLOWED_CATEGORIES
from postlake.functions.text import trim_space


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allowed_or_null(c: Column | str, values: Iterable[str] = ALLOWED_CATEGORIES) -> Column:
    """The value when it is exactly one of `values`, else NULL; the row is kept."""
    col = _col(c)
    return F.when(col.isin(list(values)), col)


def outlier(c: Column | str, values: Iterable[str] = ALLOWED_CATEGORIES) -> Column:
    """The rejected text: the value when it is non-NULL and not allowed, else NULL."""
    col = _col(c)
    return F.when(~col.isin(list(values)), col)


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Split text into an array at a literal separator; NULL stays NULL."""
    pattern = "\\Q" + sep + "\\E"
    return F.split(_col(c), pattern)


def suggestions(c: Column | str, values: Iterable[str] = ALLOWED_CATEGORIES, max_edits: int = 2, sep: str = ",") -> Column:
    """The values that the pieces of a text were probably meant to be, each once and in ascending order.

    Pieces are compared without regard to case or white space around them. Each gives all values at its
    smallest edit distance, if that is at most `max_edits`. `values` should be a short list, since every
    piece is compared with all of them.
    """
    allowed = F.array(*map(F.lit, sorted(values)))

    def nearest(piece: Column) -> Column:
        measured = F.transform(allowed, lambda value: F.struct(F.levenshtein(piece, value).alias("edits"), value.alias("value")))
        near = F.filter(measured, lambda m: m.edits <= max_edits)
        return F.transform(F.filter(near, lambda m: m.edits == F.array_min(near).edits), lambda m: m.value)

    pieces = F.transform(F.split(_col(c), "\\Q" + sep + "\\E"), lambda piece: F.lower(trim_space(piece)))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(pieces, nearest))))
