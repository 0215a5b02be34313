"""The streaming load over the message log split into several files: stops, a crash, restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from postlake.domain import SINK_COLUMNS
from postlake.plans import messages
from postlake.sources import message_stream
from postlake.streaming.ledger import read_ledger
from postlake.streaming.keyed import start_keyed_load
from postlake.streaming.load import read_sink, start_load

DRAIN = {"availableNow": True}


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("loader", [start_load, start_keyed_load], ids=["probe", "state"])
def test_restart_loads_each_new_key_once(spark, sf001, loader):
    root = tempfile.mkdtemp(prefix="restart-log-")
    log = spark.read.parquet(f"{sf001}/post_messages.parquet")
    # The test stages the log as four files by arrival time, so the stream sees four micro-batches.
    bounds = log.selectExpr("percentile_approx(unix_micros(timestamp), array(0.25, 0.5, 0.75))").first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = log
        if lo is not None:
            part = part.filter(F.unix_micros("timestamp") > lo)
        if hi is not None:
            part = part.filter(F.unix_micros("timestamp") <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{root}/inbox")
    spark.read.parquet(f"{sf001}/post_sink.parquet").select(*SINK_COLUMNS).write.parquet(f"{root}/sink")
    spark.read.parquet(f"{sf001}/load_ledger.parquet").write.parquet(f"{root}/ledger")
    paths = (f"{root}/sink", f"{root}/ledger", f"{root}/rejects", f"{root}/ck")

    def run(**hooks):
        stream = message_stream(spark, f"{root}/inbox", fmt="parquet", max_per_trigger=1)
        loader(stream, *paths, DRAIN, **hooks).awaitTermination()

    def crash_in_second_batch(epoch, number):
        if epoch == 1:
            raise Stop(number)

    with pytest.raises(StreamingQueryException):
        run(after_numbering=crash_in_second_batch)
    run()
    run()

    prior = {r.unique_id for r in spark.read.parquet(f"{sf001}/post_sink.parquet").collect()}
    clean = messages.stream_clean_rows(spark, sf001)
    wanted = {r.unique_id for r in clean.filter(F.col("unique_id").isNotNull()).collect()} - prior
    loaded = read_sink(spark, f"{root}/sink").filter("batch_id > 400").collect()
    assert sorted(r.unique_id for r in loaded) == sorted(wanted)
    ledger = read_ledger(spark, f"{root}/ledger").filter("batch_id > 400").collect()
    assert sorted(r.batch_id for r in ledger) == [401, 402, 403, 404]
    assert len({(r.query_id, r.epoch_id) for r in ledger}) == 4
    assert {r.batch_id for r in loaded} <= {401, 402, 403, 404}
