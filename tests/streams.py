"""Building message envelopes and feeding them to a file stream, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from postlake.domain import ENVELOPE_SCHEMA

BASE = dt.datetime(2026, 6, 1, 0, 0, 0)


def post(key: str | None, version: int = 1, **fields) -> dict:
    """A made-up post record in the ingest format; `version` changes the title."""
    record = {"category": "art", "index": 1, "unique_id": key, "title": f"Ink study v{version}",
              "description": "Brush work", "follower_count": "25k", "tag_list": "ink,paper",
              "is_image_or_video": "image", "image_src": "https://img.example/1.jpg", "downloaded": 1,
              "save_location": "/data/art"}
    record.update(fields)
    return record


def envelopes(payloads: list, start_offset: int, partition: int = 0) -> list[tuple]:
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, (bytes, type(None))) else (p if isinstance(p, str) else json.dumps(p)).encode()
        offset = start_offset + i
        rows.append((None, value, "post-events", partition, offset, BASE + dt.timedelta(seconds=offset), 0))
    return rows


def add_file(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    """Append one Parquet file holding `rows` to the stream's input folder."""
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
