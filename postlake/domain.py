"""Value domains and fixed schemas of the post records.

Every constant here is part of the data contract shared by the producers,
the lake and the loaded tables, so it is stated once and reused everywhere.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 13 allowed post categories, compared exactly (case and spaces matter).
ALLOWED_CATEGORIES = (
    "event-planning", "art", "home-decor", "diy-and-crafts", "education", "christmas",
    "mens-fashion", "tattoos", "vehicles", "travel", "beauty", "quotes", "finance",
)

# The 3 allowed media types, compared exactly.
ALLOWED_MEDIA = ("video", "image", "multi-video(story page format)")

# Text that producers send when a post has no description.
DESCRIPTION_PLACEHOLDER = "No description available Story format"

# Marker of a missing image; never a real shared image.
IMAGE_PLACEHOLDER = "no-image"

# Marker of a missing tag list (compared after lower-casing).
TAGS_PLACEHOLDER = "no tags"

CORRUPT = "_corrupt_record"


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# One record of the raw JSON lake, in lake column order.
LAKE_FIELDS = [
    ("index", IntegerType()), ("unique_id", StringType()), ("title", StringType()),
    ("description", StringType()), ("follower_count", StringType()), ("tag_list", StringType()),
    ("is_image_or_video", StringType()), ("image_src", StringType()), ("downloaded", IntegerType()),
    ("save_location", StringType()), ("category", StringType()),
]
LAKE_SCHEMA = _struct(LAKE_FIELDS)
LAKE_COLUMNS = [name for name, _ in LAKE_FIELDS]

# One message payload of the stream, as the stream job parses it.
PAYLOAD_FIELDS = [
    ("unique_id", StringType()), ("index", IntegerType()), ("title", StringType()),
    ("description", StringType()), ("poster_name", StringType()), ("follower_count", StringType()),
    ("tag_list", StringType()), ("is_image_or_video", StringType()), ("image_src", StringType()),
    ("save_location", StringType()), ("category", StringType()),
]
PAYLOAD_SCHEMA = _struct(PAYLOAD_FIELDS)
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

# Columns of the message log, as a broker source returns them.
ENVELOPE_SCHEMA = _struct([
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
])

# Identity and arrival order of a message: the lowest wins, the highest is the latest.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")

# The ingest contract: eleven required fields, in the order producers send them.
CONTRACT_TEXT_FIELDS = (
    "category", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "save_location",
)
CONTRACT_INT_FIELDS = ("index", "downloaded")
CONTRACT_FIELDS = (
    "category", "index", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location",
)

# Columns of the upstream post table.
SOURCE_COLUMNS = [
    "index", "unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location", "category",
]

# The incremental post table: one row per loaded post, stamped with its load's batch number.
SINK_SCHEMA = _struct([
    ("unique_id", StringType()), ("index", IntegerType()), ("title", StringType()),
    ("description", StringType()), ("poster_name", StringType()), ("follower_count", LongType()),
    ("tag_list", StringType()), ("is_image_or_video", StringType()), ("image_src", StringType()),
    ("save_location", StringType()), ("category", ArrayType(StringType())),
    ("category_outlier", StringType()), ("batch_id", LongType()),
])
SINK_COLUMNS = [f.name for f in SINK_SCHEMA.fields]
POST_COLUMNS = SINK_COLUMNS[:-1]

# The batch ledger: which (query, epoch) received which batch number.
LEDGER_SCHEMA = _struct([("query_id", StringType()), ("epoch_id", LongType()), ("batch_id", LongType())])

# The cleaned batch snapshot.
SNAPSHOT_COLUMNS = [
    "index", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "save_location", "category",
]
