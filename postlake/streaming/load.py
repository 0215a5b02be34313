"""Insert-if-absent loading of the incremental post table, in batch and as a stream.

The incremental table is the state: a post is inserted by the first load that carries
its key and never updated. Per load (one micro-batch):

1. take the batch number for (query id, epoch) from the ledger (reused on replay);
2. send corrupt payloads and rows without a key to the rejects output;
3. keep per key the earliest row by (timestamp, partition, offset);
4. drop keys that a fresh read of the table already holds (left anti join);
5. append the rest stamped with the batch number.

A replayed epoch reuses its number and inserts only what is still missing, so a failure
anywhere in the micro-batch never duplicates a post (for a single writer).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.domain import ARRIVAL_ORDER, CORRUPT, POST_COLUMNS, SINK_SCHEMA
from postlake.operators import exclude_stored, first_by_key, split_null_keys
from postlake.plans.cleaning import clean_stream
from postlake.sources import append_table, message_stream, reject_columns, with_payload
from postlake.sources.messages import load_trigger
from postlake.sources.tables import Jdbc, read_or_empty
from postlake.streaming.ledger import batch_number


def read_sink(spark: SparkSession, sink: str | Jdbc) -> DataFrame:
    """The incremental table (a Parquet folder or a JDBC table), or an empty one before the first load."""
    return read_or_empty(spark, sink, SINK_SCHEMA)


def earliest_per_key(cleaned: DataFrame, keys: Sequence[str] = ("unique_id",),
                     order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per non-NULL key, the row with the lowest `order` values."""
    keyed, _ = split_null_keys(cleaned, keys)
    return first_by_key(keyed, keys, order)


def stamp_new(first: DataFrame, known: DataFrame, batch_id: int, keys: Sequence[str] = ("unique_id",)) -> DataFrame:
    """Rows of `first` (one per key) whose key `known` lacks, stamped with batch_id."""
    return exclude_stored(first, known, keys).select(*POST_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))


def new_rows(cleaned: DataFrame, known: DataFrame, batch_id: int, keys: Sequence[str] = ("unique_id",),
             order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Rows to append: the earliest row of each non-NULL key that `known` lacks, stamped with batch_id."""
    return stamp_new(earliest_per_key(cleaned, keys, order), known, batch_id, keys)


def insert_new(spark: SparkSession, cleaned: DataFrame, sink: str | Jdbc, batch_id: int,
               keys: Sequence[str] = ("unique_id",), order: Sequence[str] = ARRIVAL_ORDER,
               max_writers: int | None = None) -> None:
    """Append the new posts of `cleaned` to the table at `sink`, stamped with `batch_id`."""
    first = earliest_per_key(cleaned, keys, order).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first.count()  # fills the cache, so the join with the table is planned from its real size
        append_table(stamp_new(first, read_sink(spark, sink), batch_id, keys), sink, max_writers=max_writers)
    finally:
        first.unpersist()


def load_batch(spark: SparkSession, messages: DataFrame, sink: str, ledger: str, rejects: str,
               query_id: str, epoch_id: int, after_numbering: Callable[[int, int], None] | None = None,
               max_writers: int | None = None, after_append: Callable[[int, int], None] | None = None) -> int:
    """Load one micro-batch of raw messages; returns its batch number."""
    number = batch_number(spark, ledger, query_id, epoch_id)
    if after_numbering is not None:
        after_numbering(epoch_id, number)
    # One parse of the micro-batch feeds both the rejects and the new rows. The raw value is not kept with it.
    parsed = with_payload(messages.select("partition", "offset", "timestamp", "value"))
    routed = parsed.select("*", *reject_columns(parsed)).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Rejects of an epoch are replaced as a whole, so a replay writes them once.
        (routed.filter(F.col("errors").isNotNull()).select("partition", "offset", "payload", "errors")
         .write.mode("overwrite").parquet(f"{rejects}/query={query_id}/epoch={epoch_id}"))
        cleaned = clean_stream(routed.filter(F.col("errors").isNull()).drop(CORRUPT))
        insert_new(spark, cleaned, sink, number, max_writers=max_writers)
    finally:
        routed.unpersist()
    if after_append is not None:
        after_append(epoch_id, number)
    return number


def start_load(stream: DataFrame, sink: str, ledger: str, rejects: str, checkpoint: str,
               trigger: dict | None = None, after_numbering: Callable[[int, int], None] | None = None,
               max_writers: int | None = None,
               after_append: Callable[[int, int], None] | None = None) -> StreamingQuery:
    """Start the streaming load of raw message envelopes into the incremental table.

    `trigger` defaults to a micro-batch every second; pass {"availableNow": True} to
    drain what is there and stop. The checkpoint makes restarts resume after the last
    committed micro-batch. The optional hooks `after_numbering(epoch, number)` and
    `after_append(epoch, number)` run after the ledger write and after the append, for
    progress reporting.
    """
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_batch(session, batch, sink, ledger, rejects, query_id, epoch_id, after_numbering, max_writers,
                   after_append)

    writer = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 second"})))
    return writer.start()


def run_stream(spark: SparkSession, source: str | dict, sink: str, ledger: str, rejects: str, checkpoint: str,
               fmt: str = "kafka", trigger: dict | None = None, max_per_trigger: int | None = 1000,
               max_writers: int | None = None, key_memory: str = "table") -> StreamingQuery:
    """The streaming job: read the topic (or a folder of envelope files) from the earliest offset and load it.

    `key_memory="table"` probes the table's keys every micro-batch (no state, no Python);
    "state" remembers loaded keys in the query's state store, so the work per micro-batch
    follows the micro-batch rather than the table.
    """
    stream = message_stream(spark, source, fmt=fmt, max_per_trigger=max_per_trigger)
    trigger = trigger or load_trigger(fmt)
    if key_memory == "state":
        from postlake.streaming.keyed import start_keyed_load

        return start_keyed_load(stream, sink, ledger, rejects, checkpoint, trigger, max_writers=max_writers)
    return start_load(stream, sink, ledger, rejects, checkpoint, trigger, max_writers=max_writers)
