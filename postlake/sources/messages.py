"""The message log: envelopes as a broker returns them, decoded and parsed.

In production the log is a Kafka topic; offline it is any table or folder of files
with the same envelope columns (key, value, topic, partition, offset, timestamp,
timestampType). Parsing is a projection, so it works on batch and streaming frames.
"""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlake.operators.barrier import computed_once
from postlake.domain import CORRUPT, ENVELOPE_SCHEMA, PAYLOAD_SCHEMA
from postlake.functions.text import decode_payload
from postlake.sources.json_options import STRICT_JSON, field_value, has_bad_integer, is_one_object, parsed_object

PAYLOAD_READ_SCHEMA = StructType(PAYLOAD_SCHEMA.fields + [StructField(CORRUPT, StringType(), True)])


def read_messages(spark: SparkSession, source: str | dict, fmt: str = "parquet") -> DataFrame:
    """The whole log as a batch frame: a path in a file format, or Kafka options (`fmt="kafka"`)."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **dict(source)}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(ENVELOPE_SCHEMA).format(fmt).load(source)


def stream_glob(path: str) -> str:
    """A glob that matches exactly one file, for file stream sources that need a folder or glob."""
    if _glob.has_magic(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def kafka_options(source: dict, starting: str = "earliest", max_per_trigger: int | None = 1000,
                  max_delay: str = "1s") -> dict[str, str]:
    """Reader options for a topic: a micro-batch is due when `max_per_trigger` offsets wait, or after `max_delay`.

    It takes at most that many offsets. Options given in `source` win over these.
    """
    options = {"startingOffsets": starting}
    if max_per_trigger:
        options |= {"minOffsetsPerTrigger": str(max_per_trigger), "maxTriggerDelay": max_delay,
                    "maxOffsetsPerTrigger": str(max_per_trigger)}
    return options | source


def message_stream(spark: SparkSession, source: str | dict, fmt: str = "kafka", starting: str = "earliest",
                   max_per_trigger: int | None = 1000) -> DataFrame:
    """The log as a streaming frame, from the earliest offset by default.

    With `fmt="kafka"`, `source` holds the Kafka options (bootstrap servers, subscribe)
    and micro-batches follow `kafka_options`. With a file format,
    `source` is a folder or glob of envelope files and `max_per_trigger` caps the files
    per micro-batch.
    """
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**kafka_options(dict(source), starting, max_per_trigger)).load()
    if starting != "earliest":
        raise ValueError("a file stream always starts from the earliest file")
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.load(source)


def load_trigger(fmt: str) -> dict[str, str]:
    """When to look for messages: all the time in a topic, which itself says when a load is due, else every second."""
    return {"processingTime": "0 seconds" if fmt == "kafka" else "1 second"}


def decode_envelopes(df: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text; the other envelope columns unchanged."""
    return df.select(decode_payload("key").alias("key"), decode_payload("value").alias("value"),
                     "topic", "partition", "offset", "timestamp", "timestampType")


def with_payload(df: DataFrame, value: str = "value", keep_value: bool = True) -> DataFrame:
    """The columns of `df`, then the stream payload fields and `_corrupt_record` of its binary `value`.

    A payload is valid when its bytes are UTF-8 and hold exactly one JSON object with an
    integer `index` within 32 bits. For corrupt payloads every field is NULL and
    `_corrupt_record` holds the decoded text, invalid sequences replaced ('' when the value
    itself is NULL).

    The JSON is parsed once, in its own projection; the validity flag and the field
    columns are read from that one parse. With `keep_value=False` the raw bytes are not
    carried past the parse.
    """
    cols = df.columns
    text = F.col(value).cast("string")
    parsed = df.select(*cols, text.alias("_text"), parsed_object(text, PAYLOAD_READ_SCHEMA).alias("_p"))
    p = F.col("_p")
    bad = (F.col(value).isNull() | ~F.is_valid_utf8(F.col("_text")) | p.isNull() | p[CORRUPT].isNotNull()
           | has_bad_integer(p, PAYLOAD_READ_SCHEMA) | ~is_one_object(F.col("_text")))
    flagged = parsed.select(*cols, "_text", "_p", bad.alias("_bad"))
    ok = ~F.col("_bad")
    cols = cols if keep_value else [c for c in cols if c != value]
    return computed_once(flagged.select(*cols, *[F.when(ok, field_value(p, f, F.col("_text"))).alias(f.name) for f in PAYLOAD_SCHEMA.fields],
                          F.when(F.col("_bad"), F.coalesce(F.make_valid_utf8("_text"), F.lit(""))).alias(CORRUPT)))


def parse_messages(df: DataFrame) -> DataFrame:
    """partition, offset, timestamp, the payload fields and `_corrupt_record`, one row per message."""
    return with_payload(df.select("partition", "offset", "timestamp", "value"), keep_value=False)


def reject_columns(df: DataFrame, value: str = "value") -> list:
    """`payload` (the value as UTF-8 text) and `errors` (reason codes), both NULL for an accepted message.

    Expects the columns of `with_payload`. A message is rejected when its payload is corrupt
    (not UTF-8, not one JSON object, or an `index` that is not a 32-bit JSON integer) or when
    it has no post key; an empty string is a key. The loose parse that tells malformed JSON
    from a mistyped index runs only for rejected rows.
    """
    payload = F.col(value).cast("string")
    loose = F.from_json(payload, f"{CORRUPT} STRING", STRICT_JSON)
    not_utf8 = F.col(value).isNotNull() & ~F.is_valid_utf8(payload)
    # Invalid byte sequences become replacement characters, so every payload is valid text.
    shown = F.when(not_utf8, F.make_valid_utf8(payload)).otherwise(payload)
    malformed = F.col(value).isNull() | loose.isNull() | loose[CORRUPT].isNotNull() | ~is_one_object(payload)
    bad = F.col(CORRUPT).isNotNull() | F.col("unique_id").isNull()
    errors = (F.when(~bad, F.lit(None))
              .when(not_utf8, F.array(F.lit("invalid_utf8")))
              .when(malformed, F.array(F.lit("malformed_json")))
              .when(F.col(CORRUPT).isNotNull(), F.array(F.lit("index_not_int32")))
              .otherwise(F.array(F.lit("missing_unique_id"))))
    return [F.when(bad, shown).alias("payload"), errors.alias("errors")]


def message_rejects(df: DataFrame) -> DataFrame:
    """Messages the stream job sets aside: partition, offset, payload text and reason codes."""
    parsed = with_payload(df.select("partition", "offset", "value"))
    bad = parsed.filter(F.col(CORRUPT).isNotNull() | F.col("unique_id").isNull())
    return bad.select("partition", "offset", *reject_columns(bad))
