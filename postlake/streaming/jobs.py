"""The streaming jobs, each run to completion over the message log of a tables folder.

Every job reads the log as a stream from the earliest offset, writes to a fresh run
folder under the session's checkpoint directory (tables, rejects and checkpoints), and
returns what it wrote. In production the same functions take a Kafka source and keep
running with a one-second trigger.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import catalog
from postlake.domain import SINK_COLUMNS
from postlake.operators import exclude_stored
from postlake.plans.cleaning import STREAM_CLEAN_COLUMNS, clean_stream
from postlake.sources import decode_envelopes, message_stream, overwrite_table, parse_messages, stream_glob
from postlake.streaming.aggregates import category_counts, current_result, hourly_counts, start_updates
from postlake.streaming.archive import read_archive, start_archive
from postlake.streaming.ingest import start_live_ingest, submission_stream
from postlake.streaming.ledger import current_batch_number, read_ledger
from postlake.streaming.load import read_sink, start_load

DRAIN = {"availableNow": True}


def log_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The message log table of `root` as a file stream of envelopes, from the earliest record.

    All files that wait make one micro-batch unless `max_files` caps them. Each micro-batch has costs
    of its own (state of every partition, a pass over the table's keys), which a cap repeats for every few files.
    """
    return message_stream(spark, stream_glob(catalog.table_path(root, "post_messages")), fmt="parquet",
                          max_per_trigger=max_files)


def _drain(query) -> None:
    query.awaitTermination()


def _stream_to_table(df: DataFrame, out: str) -> None:
    q = (df.writeStream.format("parquet").option("path", f"{out}/table")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(**DRAIN).start())
    _drain(q)


def read_message_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Subscribe to the log from the earliest offset; key and payload decoded as text."""
    out = catalog.run_folder(spark, "read_message_envelopes")
    _stream_to_table(decode_envelopes(log_stream(spark, root)), out)
    return spark.read.parquet(f"{out}/table")


def exclude_known_keys_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream form of the key exclusion: arriving cleaned messages whose key the static table lacks."""
    out = catalog.run_folder(spark, "exclude_known_keys_stream")
    known = catalog.read(spark, root, "post_sink")

    def write_unknown(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.count()  # fills the cache, so the join with the table is planned from its real size
            # A repeated micro-batch replaces what it wrote before.
            exclude_stored(batch, known, ["unique_id"]).write.mode("overwrite").parquet(f"{out}/table/epoch={epoch_id}")
        finally:
            batch.unpersist()

    cleaned = clean_stream(parse_messages(log_stream(spark, root))).select(*STREAM_CLEAN_COLUMNS)
    _drain(cleaned.writeStream.foreachBatch(write_unknown).option("checkpointLocation", f"{out}/checkpoint")
           .trigger(**DRAIN).start())
    return spark.read.parquet(f"{out}/table").select(*STREAM_CLEAN_COLUMNS)


def archive_messages_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Archive every payload into the lake as a stream, restart once on the same checkpoint, read it back."""
    out = catalog.run_folder(spark, "archive_messages_to_lake")
    for _ in range(2):
        # The second run finds everything committed and adds nothing.
        _drain(start_archive(log_stream(spark, root), f"{out}/lake", f"{out}/checkpoint", DRAIN))
    return read_archive(spark, f"{out}/lake").select(F.col("body").alias("payload"))


def _prepare_tables(spark: SparkSession, root: str, out: str) -> int:
    """Working copies of the incremental table and ledger; returns the ledger's largest number."""
    overwrite_table(catalog.read(spark, root, "post_sink").select(*SINK_COLUMNS), f"{out}/sink")
    overwrite_table(catalog.read(spark, root, "load_ledger"), f"{out}/ledger")
    return int(current_batch_number(read_ledger(spark, f"{out}/ledger")).first()["batch_id"])


def stream_insert_new_posts(spark: SparkSession, root: str) -> DataFrame:
    """The streaming load: number each micro-batch durably and append posts whose key is new."""
    out = catalog.run_folder(spark, "stream_insert_new_posts")
    prior = _prepare_tables(spark, root, out)
    _drain(start_load(log_stream(spark, root), f"{out}/sink", f"{out}/ledger", f"{out}/rejects",
                      f"{out}/checkpoint", DRAIN))
    return read_sink(spark, f"{out}/sink").filter(F.col("batch_id") > prior)


def live_ingest_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Check and publish all submissions as a stream, load the messages, and return the rows added to the post table."""
    out = catalog.run_folder(spark, "live_ingest_to_table")
    prior = _prepare_tables(spark, root, out)
    arrived = submission_stream(spark, stream_glob(catalog.table_path(root, "post_submissions")))
    start_live_ingest(arrived, f"{out}/messages", f"{out}/rejects", f"{out}/sink", f"{out}/ledger", f"{out}/checkpoint",
                      drain=True)
    return read_sink(spark, f"{out}/sink").filter(F.col("batch_id") > prior)


def hourly_message_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming count of messages per hour of producer time, hours kept open 48 hours."""
    out = catalog.run_folder(spark, "hourly_message_counts_stream")
    _drain(start_updates(hourly_counts(log_stream(spark, root)), f"{out}/updates", f"{out}/checkpoint", DRAIN))
    return current_result(spark, f"{out}/updates", ["window_start"]).select(
        "window_start", "window_end", "messages", "corrupt", "valid_keyed")


def category_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of cleaned messages per category, final totals."""
    out = catalog.run_folder(spark, "category_counts_stream")
    _drain(start_updates(category_counts(log_stream(spark, root)), f"{out}/updates", f"{out}/checkpoint", DRAIN))
    return current_result(spark, f"{out}/updates", ["category"]).select(
        "category", "messages", "outliers", "first_seen", "last_seen")
