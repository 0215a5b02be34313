"""Parquet tables whose content changes in one step: a list says which of their folders count.

A table starts as a plain folder of files. Replacing its rows, or merging its files, writes new
folders inside it and then adds a version: one row that lists the folders (the parts) that hold the
table from now on. Readers take the highest version. A job that stops before that row is written has
changed nothing, and one that stops after it is complete. Appended rows go into the last part, so an
append costs no version.

A table with versions must be read by `read_table`: other readers see only the files from before the
first version. Parts that no longer count stay on disk until somebody deletes them (`unused_parts`
lists them). One job at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION_SCHEMA = "version long, parts array<string>, label string"
#: Files below half this size are worth merging.
TARGET_FILE_BYTES = 128 << 20


def _versions(table: str) -> str:
    return f"{table}/_table/versions"


def _history(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(VERSION_SCHEMA).json(_versions(table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """The highest version and its parts, relative to the table; (0, ["."]) for a plain folder."""
    history = _history(spark, table)
    row = history.orderBy(F.desc("version")).first() if history is not None else None
    return (row.version, list(row.parts)) if row else (0, ["."])


def current_label(spark: SparkSession, table: str) -> str | None:
    """The label given last with a version, which tells a repeated job what the table already holds."""
    history = _history(spark, table)
    row = history.filter("label is not null").orderBy(F.desc("version")).first() if history is not None else None
    return row.label if row else None


def part_paths(table: str, parts: list[str]) -> list[str]:
    return [table if part == "." else f"{table}/{part}" for part in parts]


def _switch(spark: SparkSession, table: str, version: int, parts: list[str], label: str | None = None) -> None:
    # One task writes one file, which appears under its final name when it is complete.
    row = spark.range(1).select(F.lit(version).alias("version"), F.array(*map(F.lit, parts)).alias("parts"),
                                F.lit(label).cast("string").alias("label"))
    row.coalesce(1).write.mode("append").json(_versions(table))


def _new_part(df: DataFrame, table: str) -> str:
    part = f"_table/part-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table}/{part}")
    return part


def _empty_part(df: DataFrame, table: str) -> str:
    """A part without rows but with the columns of `df`, for rows to come."""
    return _new_part(df.limit(0), table)


def replace_rows(df: DataFrame, table: str, label: str | None = None) -> None:
    """Replace all rows of the Parquet table by those of `df`, which may be computed from the table itself.

    `label` is stored in the same step; see `current_label`.
    """
    spark = df.sparkSession
    version, _ = current_version(spark, table)
    _switch(spark, table, version + 1, [_new_part(df, table), _empty_part(df, table)], label)


def file_sizes(spark: SparkSession, table: str, parts: list[str]) -> dict[str, tuple[int, int]]:
    """Per part with files their number and bytes together. Only the file listing is read."""
    name = F.coalesce(F.nullif(F.regexp_extract("path", r"/(_table/part-[0-9a-f]+)/[^/]*$", 1), F.lit("")), F.lit("."))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(part_paths(table, parts))
             .groupBy(name.alias("part")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))
    return {row.part: (row.files, row.bytes) for row in files.collect()}


def merge_files(spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Merge the files of all parts whose files are small on average; every row and value stays as it is.

    Returns whether anything was merged. A repeated call finds nothing to do. If rows were appended
    to a merged part meanwhile, the version is not switched and an error is raised.
    """
    version, parts = current_version(spark, table)
    sizes = file_sizes(spark, table, parts)
    small = [part for part in parts if part in sizes and sizes[part][1] < sizes[part][0] * target_bytes / 2]
    files, size = (sum(sizes[part][k] for part in small) for k in (0, 1))
    wanted = -(-size // target_bytes)
    # The part for coming rows always has one file.
    if files <= wanted + 1:
        return False
    rows = spark.read.parquet(*part_paths(table, small))
    merged = _new_part(rows.coalesce(wanted), table)
    coming = _empty_part(rows, table)
    if file_sizes(spark, table, small) != {part: sizes[part] for part in small}:
        raise RuntimeError(f"{table} changed while its files were merged; merge them again")
    _switch(spark, table, version + 1, [*(part for part in parts if part not in small), merged, coming])
    return True


def unused_parts(spark: SparkSession, table: str) -> list[str]:
    """Folders of parts that only earlier versions list. Nobody may still be reading those versions when they are deleted."""
    history = _history(spark, table)
    if history is None:
        return []
    _, parts = current_version(spark, table)
    earlier = history.select(F.explode("parts").alias("part")).distinct().collect()
    return part_paths(table, sorted({row.part for row in earlier} - {*parts, "."}))
