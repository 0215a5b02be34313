"""Ordered slices, positions and seeded sampling with replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536


def _orders(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def slice_rows(df: DataFrame, order_by: Sequence[str | Column], offset: int = 0, limit: int = 20,
               position: str | None = "position") -> DataFrame:
    """Rows at 0-based positions offset .. offset+limit-1 of a stated order.

    Spark plans this as a top-k (each task keeps at most offset+limit rows), so the whole
    table is never sorted. `position` (when given) numbers the returned rows from `offset`.
    """
    orders = _orders(order_by)
    top = df.orderBy(*orders).offset(offset).limit(limit) if offset else df.orderBy(*orders).limit(limit)
    if position is None:
        return top
    # The window runs over at most `limit` rows that the top-k already gathered.
    numbered = top.withColumn(position, (F.row_number().over(Window.orderBy(*orders)) - 1 + offset).cast("bigint"))
    return numbered.select(position, *df.columns)


def preview(df: DataFrame, order_by: Sequence[str | Column], limit: int = 20, rank: str = "rank") -> DataFrame:
    """The first `limit` rows of a stated order, with `rank` from 1; equal rows take consecutive ranks."""
    out = slice_rows(df, order_by, 0, limit, position=rank)
    return out.withColumn(rank, (F.col(rank) + 1).cast("int"))


def with_position(df: DataFrame, position: str = "position") -> DataFrame:
    """Number every row densely from 0, in an order that depends on the content of the rows alone.

    Rows are dealt over blocks by a hash of their content and ranked within their block. Only the
    row counts of the blocks are added up in one place.
    """
    blocks = max(1, df.count() // BLOCK_ROWS)
    placed = (df.withColumn("_content", F.xxhash64(*df.columns))
              .withColumn("_block", F.pmod("_content", F.lit(blocks))))
    starts = (placed.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
              .select("_block", (F.sum("_n").over(Window.orderBy("_block")) - F.col("_n")).alias("_start")))
    in_block = F.row_number().over(Window.partitionBy("_block").orderBy("_content"))
    return (placed.withColumn("_row", in_block).join(starts, "_block")
            .withColumn(position, F.col("_start") + F.col("_row") - 1).select(*df.columns, position))


def sample_with_replacement(spark: SparkSession, df: DataFrame, draws: int, seed: int = 100,
                            draw: str = "draw") -> DataFrame:
    """`draws` independent uniform picks of rows of `df`, numbered `draw` 0 .. draws-1.

    Each draw hashes (seed, draw number) to a position in [0, row count). The same seed and rows
    give the same picks, however the rows are split over files; a row may be picked many times.
    Only a hash of each row is shuffled to number the rows.
    """
    rows = df.withColumn("_row_hash", F.xxhash64(*df.columns))
    position = F.pmod(F.xxhash64(F.lit(seed), F.col(draw)), F.lit(max(df.count(), 1)))
    picks = (spark.range(draws).withColumnRenamed("id", draw).withColumn("_position", position)
             .join(with_position(rows.select("_row_hash"), "_position"), "_position"))
    # Equal rows share a hash, so a draw can meet several copies of its row.
    return picks.join(rows, "_row_hash").dropDuplicates([draw]).select(draw, *df.columns)
