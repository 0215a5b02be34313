"""Streaming aggregations whose running results are kept as per-micro-batch updates.

Each micro-batch writes the groups it changed (update output mode) into its own folder
`epoch=<n>` of an updates table, replacing that folder on a replay. The current result
is, per group, the row of the highest epoch; it needs no rewrite of earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.domain import CORRUPT
from postlake.plans.cleaning import clean_stream
from postlake.sources import parse_messages
from postlake.sources.messages import with_payload


def hourly_counts(stream: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Messages per UTC hour of producer time: all, corrupt, and valid with a key.

    The watermark keeps each hour open for `lateness` after the latest producer time
    seen, so late messages are still counted in their own hour.
    """
    parsed = with_payload(stream.select("timestamp", "value"), keep_value=False)
    corrupt = F.col(CORRUPT).isNotNull()
    return (parsed.withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(corrupt).alias("corrupt"),
                 F.count_if(~corrupt & F.col("unique_id").isNotNull()).alias("valid_keyed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "corrupt", "valid_keyed"))


def category_counts(stream: DataFrame) -> DataFrame:
    """Cleaned messages per category (NULL for not allowed or missing), with outliers and time span."""
    cleaned = clean_stream(parse_messages(stream))
    return (cleaned.groupBy(F.col("category").getItem(0).alias("category"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("category_outlier").alias("outliers"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def start_updates(aggregate: DataFrame, updates: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each micro-batch's changed groups."""
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/epoch={epoch_id}")

    return (aggregate.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"}))
            .start())


def current_result(spark: SparkSession, updates: str, keys: Sequence[str]) -> DataFrame:
    """Per group, the latest written row of an updates table."""
    table = spark.read.parquet(updates)
    values = [c for c in table.columns if c not in (*keys, "epoch")]
    latest = F.max(F.struct(F.col("epoch"), F.struct(*values).alias("_v")))
    return table.groupBy(*keys).agg(latest["_v"].alias("_v")).select(*keys, "_v.*")
