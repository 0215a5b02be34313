"""Recovers records from corrupt lake lines and brings them back into the lake.

Most corrupt lines still hold whole records: one spread over several lines, several on one line, records in an
array or behind a truncated one. Corrupt lines that follow each other are joined again, and every complete JSON
object in them that has a post key is a record. Only corrupt lines are shuffled, and an object's lines meet in
one row, as they did in the lake.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from postlake import catalog
from postlake.domain import CORRUPT, LAKE_COLUMNS, LAKE_SCHEMA
from postlake.operators.barrier import computed_once
from postlake.operators.contract import lenient_int32
from postlake.sources.json_options import field_value, parsed_object
from postlake.sources.lake import BLANK_LINE, LAKE_READ_SCHEMA, LINE_BREAK, parse_lake_lines


def _reject(constant: str) -> None:
    raise ValueError(constant)


_JSON = json.JSONDecoder(parse_constant=_reject)


def keyed_objects(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each complete JSON object in `text` whose own unique_id is not null.

    They are taken from the left, each starting as early as possible after the one before.
    """
    at = text.find("{")
    while at >= 0:
        end = at + 1
        try:
            record, stop = _JSON.raw_decode(text, at)
            if record.get("unique_id") is not None:
                yield at, stop
                end = stop
        except (ValueError, RecursionError):
            pass
        at = text.find("{", end)


def corrupt_blocks(objects: DataFrame) -> DataFrame:
    """object_key, last_modified and `lines` for each lake object with corrupt lines: their number and text, in order.

    Lines are numbered without the blank ones, so lines that follow each other have adjacent numbers.
    """
    filled = F.filter(F.split("body", LINE_BREAK), lambda line: ~line.rlike(BLANK_LINE))
    lines = objects.select("object_key", "last_modified", F.posexplode(filled).alias("number", "line"))
    corrupt = parse_lake_lines(lines, keep_line=False).filter(F.col(CORRUPT).isNotNull())
    return (corrupt.groupBy("object_key", "last_modified")
            .agg(F.array_sort(F.collect_list(F.struct("number", F.col(CORRUPT).alias("line")))).alias("lines")))


def split_blocks(blocks: DataFrame) -> DataFrame:
    """The text of `corrupt_blocks` in parts: object_key, last_modified, position and text.

    Recovered records have a position, counted from 1 within the object. The text between them has none.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, positions, texts = [], [], []

            def add(row: int, text: str, position: int | None) -> None:
                if position or text.strip():
                    owner.append(row)
                    positions.append(position)
                    texts.append(text)

            for row, lines in enumerate(batch.column("lines").to_pylist()):
                joined: list[list[str]] = []
                for k, line in enumerate(lines):
                    if not k or line["number"] != lines[k - 1]["number"] + 1:
                        joined.append([])
                    joined[-1].append(line["line"])
                position = 0
                for text in map("\n".join, joined):
                    rest = 0
                    for start, end in keyed_objects(text):
                        position += 1
                        add(row, text[rest:start], None)
                        add(row, text[start:end], position)
                        rest = end
                    add(row, text[rest:], None)
            at = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("object_key").take(at), batch.column("last_modified").take(at),
                                              pa.array(positions, pa.int32()), pa.array(texts, pa.string())],
                                             names=["object_key", "last_modified", "position", "text"])

    return blocks.mapInArrow(split, "object_key string, last_modified timestamp, position int, text string")


def recovered_records(parts: DataFrame) -> DataFrame:
    """object_key, last_modified, position and the lake fields of the recovered records among `split_blocks`.

    An index or downloaded that is no whole number is read as leniently as at ingest, or is NULL.
    """
    text, parsed = F.col("text"), F.col("_p")
    records = parts.filter("position is not null").select("*", parsed_object(text, LAKE_READ_SCHEMA).alias("_p"))
    fields = [(lenient_int32(parsed[f.name]) if isinstance(f.dataType, IntegerType) else field_value(parsed, f, text)).alias(f.name)
              for f in LAKE_SCHEMA.fields]
    return computed_once(records.select("object_key", "last_modified", "position", *fields))


def as_lake_objects(records: DataFrame) -> DataFrame:
    """Recovered records as lake objects, one per object that they come from, under `salvaged/` and its key."""
    line = F.struct("position", F.to_json(F.struct(*LAKE_COLUMNS)).alias("line"))
    return (records.groupBy("object_key", "last_modified").agg(F.array_sort(F.collect_list(line)).alias("lines"))
            .select(F.concat(F.lit("salvaged/"), "object_key").alias("object_key"), "last_modified",
                    F.array_join("lines.line", "\n").alias("body")))


def salvage(objects: DataFrame, lake: str, rejects: str) -> DataFrame:
    """Write the recovered records as objects of a new lake table, and all other corrupt text to `rejects`.

    `objects` is the lake (object_key, last_modified, body). Returns the recovered records as read back from the
    new objects' text. Both folders must not exist yet.
    """
    spark = objects.sparkSession
    # Both outputs come from one parse of the lake.
    parts = split_blocks(corrupt_blocks(objects)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts.filter("position is null").select("object_key", F.col("text").alias("payload")).write.parquet(rejects)
        as_lake_objects(recovered_records(parts)).write.parquet(lake)
    finally:
        parts.unpersist()
    lines = (spark.read.parquet(lake).select(F.substring("object_key", len("salvaged/") + 1, 1 << 30).alias("object_key"),
                                             F.posexplode(F.split("body", "\n")).alias("at", "line"))
             .select("object_key", (F.col("at") + 1).alias("position"), "line"))
    return parse_lake_lines(lines, keep_line=False).select("object_key", "position", *LAKE_COLUMNS)


def salvage_lake_records(spark: SparkSession, root: str) -> DataFrame:
    """Recover the records hidden in corrupt lake lines; returns one row for each."""
    out = catalog.run_folder(spark, "salvage_lake_records")
    return salvage(catalog.read(spark, root, "post_lake"), f"{out}/lake", f"{out}/rejects")
