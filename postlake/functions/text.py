"""Text helpers used by the cleaning rules and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.domain import DESCRIPTION_PLACEHOLDER, TAGS_PLACEHOLDER


# White space at either end of a text, Unicode white space and separators included.
WHITE_SPACE_AT_ENDS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove white space (not only the blank) at both ends."""
    return F.regexp_replace(_col(c), WHITE_SPACE_AT_ENDS, "")


def replace_placeholders(c: Column | str, values: Iterable[str] = (DESCRIPTION_PLACEHOLDER, ""),
                         replacement: str | None = None) -> Column:
    """Replace exact placeholder texts by `replacement` (NULL by default); other text is unchanged."""
    col = _col(c)
    return F.when(col.isin(list(values)), F.lit(replacement).cast("string")).otherwise(col)


def strip_separator(c: Column | str, sep: str = ",") -> Column:
    """Delete every occurrence of the separator: 'a, b,,c' gives 'a bc'."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def decode_payload(c: Column | str) -> Column:
    """Bytes of a message as UTF-8 text; invalid sequences become replacement characters."""
    return F.make_valid_utf8(_col(c).cast("string"))


def normalized_tags(c: Column | str, sep: str = ",") -> Column:
    """Distinct tags of a tag list: split at the separator, trimmed, lower-cased.

    Empty pieces and the 'no tags' placeholder are dropped; the result is an array
    (empty for NULL input) in which each tag appears once.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), "\\Q" + sep + "\\E")
    tags = F.transform(pieces, lambda t: F.lower(trim_space(t)))
    return F.array_distinct(F.filter(tags, lambda t: (t != "") & (t != TAGS_PLACEHOLDER)))


def hour_of(c: Column | str) -> Column:
    """The UTC hour holding a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def day_of(c: Column | str) -> Column:
    """The UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
