"""Archiving the message log into the raw lake as a restartable stream.

Each message payload becomes one lake object (object_key, last_modified, body), written
many per file as JSON Lines by Spark's file sink. The sink's commit log and the
checkpoint give exactly-once output across restarts, and a payload with line breaks or
any Unicode text stays one record. The batch job reads the archive as a table of lake
objects, exactly like any other lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.text import decode_payload
from postlake.sources import message_stream

ARCHIVE_SCHEMA = "object_key STRING, last_modified TIMESTAMP, body STRING"


def lake_objects(stream: DataFrame) -> DataFrame:
    """One lake object per non-empty message: key topic/partition/offset, producer time, payload text."""
    payload = decode_payload("value")
    return (stream.filter(F.col("value").isNotNull() & (F.length("value") > 0))
            .select(F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
                    .alias("object_key"),
                    F.col("timestamp").alias("last_modified"), payload.alias("body")))


def start_archive(stream: DataFrame, lake: str, checkpoint: str, trigger: dict | None = None,
                  records_per_file: int | None = None) -> StreamingQuery:
    """Start archiving raw message envelopes into JSON Lines files under `lake`."""
    writer = (lake_objects(stream).writeStream.format("json").option("path", lake)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})))
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    return writer.start()


def read_archive(spark: SparkSession, lake: str) -> DataFrame:
    """The archived lake objects (only files the sink committed)."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(lake)


def run_archive(spark: SparkSession, source: str | dict, lake: str, checkpoint: str, fmt: str = "kafka",
                trigger: dict | None = None, records_per_file: int | None = None) -> StreamingQuery:
    """The archiver: stream the topic (or a folder of envelope files) from the earliest offset into the lake."""
    return start_archive(message_stream(spark, source, fmt=fmt), lake, checkpoint, trigger, records_per_file)
