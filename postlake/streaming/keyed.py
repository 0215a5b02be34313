"""Insert-if-absent loading with the loaded keys kept in Spark's streaming state store.

The table-probing load (`streaming.load.start_load`) reads the key column of the whole
incremental table in every micro-batch. This variant remembers every loaded key in the
query's keyed state instead, so a micro-batch costs work in proportion to its own size:

* When a checkpoint is first used, the keys the table already holds are written once as a
  seed file next to the checkpoint; the query reads them as a second stream, so they enter
  the state in the first micro-batch and are never inserted.
* Messages are grouped by key. For a key the state has not seen, the earliest message by
  (timestamp, partition, offset) is emitted and the key is marked loaded; messages of
  loaded keys are dropped. Rejected messages (corrupt payload or no key) pass through.
  Only the key, the arrival order and the raw payload cross into Python; the emitted
  messages are parsed and cleaned again in the JVM.
* Each micro-batch then takes its batch number from the ledger, writes its rejects, and
  appends its new posts unless rows with that batch number already hold them (a replay
  after a failure), so nothing is appended twice.

State is committed with the micro-batch, so a replayed micro-batch sees the state as it
was before it. On a cluster, use the RocksDB state store provider for large key sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from postlake.domain import ARRIVAL_ORDER, POST_COLUMNS
from postlake.operators import exclude_known
from postlake.plans.cleaning import stream_clean_columns
from postlake.sources import append_table, reject_columns, with_payload
from postlake.streaming.ledger import batch_number
from postlake.streaming.load import read_sink

_LOADED = StructType([StructField("loaded", BooleanType(), False)])

# What passes through the keyed state step: the key, the arrival order and the raw payload.
_NARROW = ["unique_id", "timestamp", "partition", "offset", "value"]

REJECT_GROUPS = 64


def _keyed_messages(stream: DataFrame) -> DataFrame:
    """The key of each message (NULL for rejects) beside its arrival order and raw payload."""
    parsed = with_payload(stream.select("partition", "offset", "timestamp", "value"))
    return parsed.select(*_NARROW)


def routed_messages(messages: DataFrame) -> DataFrame:
    """Raw messages (partition, offset, timestamp, value) cleaned by the stream rules, with
    `payload` and `errors` (NULL unless rejected)."""
    parsed = with_payload(messages.select("partition", "offset", "timestamp", "value"))
    routed = parsed.select("*", *reject_columns(parsed))
    return routed.select(*stream_clean_columns(), "payload", "errors")


def _seed_rows(spark: SparkSession, seed: str, like: DataFrame) -> DataFrame:
    keys = spark.readStream.schema("unique_id STRING").parquet(seed)
    cols = [F.col("unique_id") if f.name == "unique_id" else F.lit(None).cast(f.dataType).alias(f.name)
            for f in like.schema.fields]
    return keys.select(*cols, F.lit(True).alias("_seed"))


def _first_unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per key: pass rejects through; emit the earliest message of a key not loaded before."""
    if key[0] is None:
        for rows in frames:
            yield rows[~rows["_seed"].to_numpy(dtype=bool)][_NARROW]
        return
    loaded, first = state.exists, None
    for rows in frames:
        # One row at most is kept between frames, however many messages the key has.
        loaded = loaded or bool(rows["_seed"].any())
        if not loaded:
            rows = rows if first is None else pd.concat([first, rows], ignore_index=True)
            first = rows.iloc[[np.lexsort(tuple(rows[c].to_numpy() for c in reversed(ARRIVAL_ORDER)))[0]]]
    if not state.exists:
        state.update((True,))
    if not loaded:
        yield first[_NARROW]


def write_seed(spark: SparkSession, sink: str, seed: str) -> None:
    """Write the keys the table holds, once per checkpoint (kept when it already exists)."""
    try:
        spark.read.parquet(seed)
        return
    except AnalysisException:
        pass
    keys = read_sink(spark, sink).select("unique_id").filter(F.col("unique_id").isNotNull()).distinct()
    # Replaces what an interrupted earlier attempt may have left behind.
    keys.write.mode("overwrite").parquet(seed)


def start_keyed_load(stream: DataFrame, sink: str, ledger: str, rejects: str, checkpoint: str,
                     trigger: dict | None = None, after_numbering: Callable[[int, int], None] | None = None,
                     after_append: Callable[[int, int], None] | None = None,
                     max_writers: int | None = None) -> StreamingQuery:
    """Start the streaming load of raw message envelopes, remembering loaded keys in state."""
    spark = stream.sparkSession
    seed = f"{checkpoint.rstrip('/')}/seed_keys"
    write_seed(spark, sink, seed)
    messages = _keyed_messages(stream).withColumn("_seed", F.lit(False))
    both = messages.unionByName(_seed_rows(spark, seed, messages.drop("_seed")))
    out_schema = StructType([StructField(f.name, f.dataType, True) for f in messages.select(*_NARROW).schema.fields])
    # Rejects have no key and need no state, so they are spread over many groups.
    spread = F.when(F.col("unique_id").isNull(), F.pmod(F.xxhash64("partition", "offset"), F.lit(REJECT_GROUPS)))
    firsts = both.withColumn("_spread", F.coalesce(spread, F.lit(0))).groupBy("unique_id", "_spread").applyInPandasWithState(
        _first_unseen, out_schema, _LOADED, "append", GroupStateTimeout.NoTimeout)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        number = batch_number(session, ledger, query_id, epoch_id)
        if after_numbering is not None:
            after_numbering(epoch_id, number)
        batch = routed_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (batch.filter(F.col("errors").isNotNull()).select("partition", "offset", "payload", "errors")
             .write.mode("overwrite").parquet(f"{rejects}/query={query_id}/epoch={epoch_id}"))
            new = batch.filter(F.col("errors").isNull()).select(*POST_COLUMNS)
            # Only a replay of this very micro-batch can have appended these keys already.
            done = read_sink(session, sink).filter(F.col("batch_id") == number)
            rows = exclude_known(new, done, ["unique_id"]).withColumn("batch_id", F.lit(number).cast("bigint"))
            append_table(rows, sink, max_writers=max_writers)
        finally:
            batch.unpersist()
        if after_append is not None:
            after_append(epoch_id, number)

    return (firsts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())
