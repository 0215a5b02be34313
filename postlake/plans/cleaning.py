"""The two cleaning presets: the batch snapshot's and the stream table's.

They differ on purpose. The batch preset drops rows with a bad media type or category
and rewrites descriptions and tags; the stream preset keeps every row, nulls a bad
category (keeping its text in `category_outlier`) and leaves the other text alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.domain import (
    ALLOWED_CATEGORIES,
    ALLOWED_MEDIA,
    CORRUPT,
    DESCRIPTION_PLACEHOLDER,
    SNAPSHOT_COLUMNS,
)
from postlake.functions import allowed_or_null, outlier, parse_count, replace_placeholders, split_list, strip_separator
from postlake.operators import distinct_rows, keep_allowed

STREAM_CLEAN_COLUMNS = [
    "partition", "offset", "timestamp", "unique_id", "index", "title", "description", "poster_name",
    "follower_count", "tag_list", "is_image_or_video", "image_src", "save_location", "category",
    "category_outlier",
]


def keep_snapshot_rows(records: DataFrame) -> DataFrame:
    """Records with an allowed media type and an allowed category."""
    return keep_allowed(keep_allowed(records, "is_image_or_video", ALLOWED_MEDIA), "category", ALLOWED_CATEGORIES)


def batch_clean_columns() -> list:
    """The batch preset as column expressions over lake columns, in output order."""
    return [
        "index", "unique_id", "title",
        replace_placeholders("description", (DESCRIPTION_PLACEHOLDER, "")).alias("description"),
        parse_count("follower_count").alias("follower_count"),
        strip_separator("tag_list").alias("tag_list"),
        "is_image_or_video", "image_src", "save_location", "category",
    ]


def clean_batch(records: DataFrame) -> DataFrame:
    """Batch preset over non-corrupt lake records.

    Drop `downloaded`, keep one row per distinct record (raw text compared exactly),
    keep allowed media types and categories, then parse follower counts, null the
    description placeholder and empty descriptions, and delete commas from tag lists.
    """
    return keep_snapshot_rows(distinct_rows(records.select(*SNAPSHOT_COLUMNS))).select(*batch_clean_columns())


def stream_clean_columns() -> list:
    """The stream preset as column expressions over parsed message columns, in output order."""
    return [
        "partition", "offset", "timestamp", "unique_id", "index", "title", "description", "poster_name",
        parse_count("follower_count").alias("follower_count"),
        "tag_list", "is_image_or_video", "image_src", "save_location",
        split_list(allowed_or_null("category")).alias("category"),
        outlier("category").alias("category_outlier"),
    ]


def clean_stream(parsed: DataFrame) -> DataFrame:
    """Stream preset over parsed, non-corrupt messages (works on streaming frames).

    follower_count becomes BIGINT; an allowed category becomes a one-element list and a
    rejected one moves to `category_outlier`. Every row is kept.
    """
    good = parsed.filter(F.col(CORRUPT).isNull()) if CORRUPT in parsed.columns else parsed
    return good.select(*stream_clean_columns())
