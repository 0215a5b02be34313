"""Keyed tables: Parquet folders or JDBC tables, read in parallel and written whole or appended.

A table is named by a path (Parquet, or another file format given as `fmt`) or by a
`Jdbc` handle. Writes never funnel a frame into one task: `max_writers` caps the
number of concurrent writers (JDBC connections or output files); without it there is
one per partition of the frame.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from postlake.sources.parts import current_version, part_paths, replace_rows


@dataclass(frozen=True)
class Jdbc:
    """A JDBC table: connection URL, table name and connection properties (user, password, driver)."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


def range_predicates(column: str, lower: int, upper: int, num_ranges: int) -> list[str]:
    """WHERE clauses that split a table into `num_ranges` ranges of an integer column.

    The ranges are contiguous and cover every value: the first also takes values below
    `lower` and NULLs, the last every value from its start upwards, so no row is lost at
    an edge or outside the bounds.
    """
    num_ranges = max(1, min(num_ranges, upper - lower + 1))
    step = (upper - lower + 1) / num_ranges
    return predicates_from([lower + int(step * i) for i in range(num_ranges)], column)


def predicates_from(starts: list[int], column: str) -> list[str]:
    """WHERE clauses for the ranges that begin at `starts`; together they cover every value and NULL."""
    preds = []
    for i, start in enumerate(starts):
        parts = []
        if i > 0:
            parts.append(f"{column} >= {start}")
        if i + 1 < len(starts):
            parts.append(f"{column} < {starts[i + 1]}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if i == 0:
            clause = f"({clause}) OR {column} IS NULL"
        preds.append(clause)
    return preds


def balanced_query(table: str, column: str, num_ranges: int) -> str:
    """SQL for the first value of each of `num_ranges` ranges of `column` that hold equally many rows."""
    return (f"(SELECT MIN({column}) AS start FROM (SELECT {column}, NTILE({num_ranges}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) placed GROUP BY part) starts")


def balanced_starts(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """The first value of each of `num_ranges` ranges of `column` that hold about equally many rows."""
    shares = [part / num_ranges for part in range(num_ranges)]
    starts = df.agg(F.percentile_approx(column, shares, 100 * num_ranges)).first()[0]
    return sorted(set(starts or []))


def read_table(spark: SparkSession, table: str | Jdbc, fmt: str = "parquet", partition_column: str | None = None,
               num_partitions: int | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table in parallel.

    `partition_column` and `num_partitions` split the read into ranges of that integer column.
    The ranges hold about equally many rows, however the values are spread, or are equally wide
    between `bounds` where these are given. Each range of a JDBC table has its own connection.
    File tables are split by Spark's file scan and need no column; if one is given, each range is
    a scan with a pushed-down filter, which reads little more than its own rows if the table is
    sorted by the column.
    """
    split = bool(partition_column) and (num_partitions or 0) > 1
    starts = None
    if isinstance(table, Jdbc):
        props = dict(table.properties)
        if split and bounds is None:
            found = spark.read.jdbc(table.url, balanced_query(table.table, partition_column, num_partitions), properties=props)
            starts = sorted({int(row[0]) for row in found.collect()})
        if starts or (split and bounds):
            preds = predicates_from(starts, partition_column) if starts else range_predicates(
                partition_column, *bounds, num_partitions)
            return spark.read.jdbc(table.url, table.table, predicates=preds, properties=props)
        return spark.read.jdbc(table.url, table.table, properties=props)
    rows = (spark.read.parquet(*part_paths(table, current_version(spark, table)[1])) if fmt == "parquet"
            else spark.read.format(fmt).load(table))
    if not split:
        return rows
    preds = (range_predicates(f"`{partition_column}`", *bounds, num_partitions) if bounds else
             predicates_from(balanced_starts(rows, partition_column, num_partitions), f"`{partition_column}`"))
    return reduce(DataFrame.union, [rows.filter(pred) for pred in preds]) if preds else rows


def read_or_empty(spark: SparkSession, table: str | Jdbc, schema: StructType) -> DataFrame:
    """A JDBC table or a Parquet folder; a folder that does not exist yet is an empty table."""
    if isinstance(table, Jdbc):
        return read_table(spark, table)
    try:
        return spark.read.schema(schema).parquet(*part_paths(table, current_version(spark, table)[1]))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _limit_writers(df: DataFrame, max_writers: int | None) -> DataFrame:
    # A repartition leaves the tasks that compute the rows as they are; only the writers are fewer.
    return df.repartition(max_writers) if max_writers else df


def overwrite_table(df: DataFrame, table: str | Jdbc, fmt: str = "parquet", max_writers: int | None = None,
                    partition_by: list[str] | None = None) -> None:
    """Replace a table with the rows of `df`.

    A Parquet table that has versions gets a new one, so readers never meet a partly written table.
    Other folders are overwritten, and a run that stops meanwhile leaves them incomplete.
    """
    df = _limit_writers(df, max_writers)
    if isinstance(table, Jdbc):
        df.write.mode("overwrite").jdbc(table.url, table.table, properties=dict(table.properties))
        return
    if fmt == "parquet" and not partition_by and current_version(df.sparkSession, table)[0]:
        replace_rows(df, table)
        return
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(table)


def append_table(df: DataFrame, table: str | Jdbc, fmt: str = "parquet", max_writers: int | None = None,
                 batch_size: int = 1000) -> None:
    """Append the rows of `df` to a table (created when absent), in the database's default isolation."""
    df = _limit_writers(df, max_writers)
    if isinstance(table, Jdbc):
        (df.write.mode("append").option("batchsize", batch_size)
         .jdbc(table.url, table.table, properties=dict(table.properties)))
        return
    if fmt == "parquet":
        [table] = part_paths(table, current_version(df.sparkSession, table)[1][-1:])
    df.write.mode("append").format(fmt).save(table)


def literal_row(spark: SparkSession, **values) -> DataFrame:
    """A one-row table of literal values (no driver-side data is shipped)."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
