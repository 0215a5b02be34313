"""Keeps the cleaned snapshot current as lake objects arrive and expire.

The snapshot table remembers for each distinct record how many lake lines hold it. A run reads only
the objects that came or went since the last one, adds up what they change, and merges that into the
table, so a record goes when the last line that held it is gone. The new rows and the day they stand for
become visible in one step: a run that stops before has changed nothing, and one that is repeated finds
its day done.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from postlake import catalog
from postlake.domain import CORRUPT, SNAPSHOT_COLUMNS
from postlake.functions import day_of
from postlake.plans.cleaning import batch_clean_columns, keep_snapshot_rows
from postlake.sources import corrupt_lines, read_lake_records
from postlake.sources.parts import current_label, replace_rows
from postlake.sources.tables import read_or_empty

KEEP_DAYS = 7

_TYPES = {"index": IntegerType(), "follower_count": LongType()}
#: The snapshot's columns, a digest of the record as the lake holds it, and the number of lines that hold it.
HELD_SCHEMA = StructType([StructField(name, _TYPES.get(name, StringType())) for name in SNAPSHOT_COLUMNS]
                         + [StructField("record", StringType()), StructField("holders", LongType())])


def record_changes(records: DataFrame, change: str) -> DataFrame:
    """Per distinct record that the snapshot takes, by how many lines its holders change; cleaned, in HELD_SCHEMA.

    `records` are valid lake records, and the column `change` is 1 for those that came and -1 for those that went.
    """
    summed = (keep_snapshot_rows(records).groupBy(*SNAPSHOT_COLUMNS).agg(F.sum(change).alias("holders"))
              .filter("holders <> 0"))
    digest = F.sha2(F.to_json(F.struct(*SNAPSHOT_COLUMNS), {"ignoreNullFields": "false"}), 256)
    return summed.select(*batch_clean_columns(), digest.alias("record"), "holders")


def merge_changes(held: DataFrame, changes: DataFrame) -> DataFrame:
    """The held records after `changes`; those that no line holds any more are gone."""
    old, new = held.alias("old"), changes.alias("new")
    known = F.col("old.record").isNotNull()
    holders = F.coalesce("old.holders", F.lit(0)) + F.coalesce("new.holders", F.lit(0))
    values = [F.when(known, F.col(f"old.{name}")).otherwise(F.col(f"new.{name}")).alias(name)
              for name in (*SNAPSHOT_COLUMNS, "record")]
    return (old.join(new, F.col("old.record") == F.col("new.record"), "full_outer")
            .select(*values, holders.alias("holders")).filter("holders > 0"))


def _between(first: dt.date, last: dt.date) -> Column:
    """Whether last_modified is on a UTC date from `first` to `last`; the bounds reach the scan."""
    start, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (first, last + dt.timedelta(1)))
    return (F.col("last_modified") >= F.lit(start)) & (F.col("last_modified") < F.lit(end))


def refresh_snapshot(objects: DataFrame, table: str, rejects: str, day: dt.date, keep_days: int = KEEP_DAYS) -> None:
    """Bring the snapshot table to `day`: objects dated from `keep_days` days before it up to it count.

    `objects` is the lake (object_key, last_modified, body); only what came or went since the table's last
    day is read. Corrupt lines of new objects go to a folder of their day under `rejects`, which a repeated
    run replaces. Days run in order, and any number of days may be taken at once.
    """
    spark = objects.sparkSession
    done = current_label(spark, table)
    last = dt.date.fromisoformat(done) if done else None
    if last == day:
        return
    if last and last > day:
        raise ValueError(f"the snapshot already stands for {last}, later than {day}")
    keep = dt.timedelta(keep_days)
    came = _between(max(day - keep, last + dt.timedelta(1)) if last else day - keep, day)
    went = _between(last - keep, min(last, day - keep - dt.timedelta(1))) if last else F.lit(False)
    changed = objects.filter(came | went).select("object_key", "body", F.when(came, 1).otherwise(-1).alias("change"))
    # Both outputs come from one parse.
    records = read_lake_records(changed, keep=("object_key", "change")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        corrupt_lines(records.filter("change = 1")).write.mode("overwrite").parquet(f"{rejects}/day={day}")
        changes = record_changes(records.filter(F.col(CORRUPT).isNull()), "change")
        replace_rows(merge_changes(read_or_empty(spark, table, HELD_SCHEMA), changes), table, day.isoformat())
    finally:
        records.unpersist()


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a snapshot table kept by `refresh_snapshot`."""
    return read_or_empty(spark, table, HELD_SCHEMA).select(*SNAPSHOT_COLUMNS)


def refresh_clean_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh for every day that has lake objects, in order, and return the snapshot after the last."""
    out = catalog.run_folder(spark, "refresh_clean_snapshot")
    objects = catalog.read(spark, root, "post_lake")
    for row in objects.select(day_of("last_modified").alias("day")).distinct().orderBy("day").collect():
        refresh_snapshot(objects, f"{out}/snapshot", f"{out}/rejects", row.day)
    return read_snapshot(spark, f"{out}/snapshot")
