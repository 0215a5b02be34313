"""The live path on small made-up submissions: stops in every query, and the whole table against the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from postlake.plans.ingest import ingest_submissions
from postlake.streaming.ingest import SUBMISSION_SCHEMA, start_live_ingest, submission_stream
from postlake.streaming.jobs import live_ingest_to_table
from postlake.streaming.load import read_sink
from tests.streams import post

WHEN = dt.datetime(2026, 6, 1)


class Live:
    """One set of folders, and runs of the job on them."""

    def __init__(self, spark):
        self.spark, self.root, self.requests = spark, tempfile.mkdtemp(prefix="live-"), 0

    def submit(self, *records):
        rows = [(self.requests + k, WHEN, "application/json", json.dumps(record)) for k, record in enumerate(records)]
        self.requests += len(rows)
        self.spark.createDataFrame(rows, SUBMISSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/in")

    def run(self, **hooks):
        names = ("messages", "rejects", "sink", "ledger", "checkpoint")
        start_live_ingest(submission_stream(self.spark, f"{self.root}/in", 1), *(f"{self.root}/{n}" for n in names), drain=True, **hooks)

    def published(self):
        return sorted(r.offset for r in self.spark.read.parquet(f"{self.root}/messages").collect())

    def loaded(self):
        return sorted((r.unique_id, r.title, r.batch_id) for r in read_sink(self.spark, f"{self.root}/sink").collect())


def test_stops_lose_and_repeat_nothing(spark):
    live = Live(spark)
    live.submit(post("a", 1), post("a", 2), {"title": "no key"})
    live.submit(post("b", 1), post("a", 3))
    live.run()
    assert live.published() == [0, 1, 3, 4]
    assert [row[:2] for row in live.loaded()] == [("a", "Ink study v1"), ("b", "Ink study v1")]
    rejected = spark.read.parquet(f"{live.root}/rejects/submissions").collect()
    assert [r.request_id for r in rejected] == [2] and "unique_id" in rejected[0].errors

    # The publisher stops after its write, but before it notes that the micro-batch is done.
    commits = f"{live.root}/checkpoint/publish/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    live.submit(post("c", 1))
    before = live.loaded()

    def stop(epoch, number):
        raise RuntimeError("stopped")

    for hook in ("after_numbering", "after_append"):
        with pytest.raises(StreamingQueryException):
            live.run(**{hook: stop})
        assert live.published() == [0, 1, 3, 4, 5]
    live.run()
    assert live.published() == [0, 1, 3, 4, 5]
    assert set(before) < set(live.loaded()) and [row[0] for row in live.loaded()] == ["a", "b", "c"]


def test_all_submissions_as_one_batch(spark, odd):
    rows = live_ingest_to_table(spark, odd).collect()
    sent = {r.request_id: json.loads(r.value) for r in ingest_submissions(spark, odd).collect()}
    order = {r.request_id: r.received_at for r in spark.read.parquet(f"{odd}/post_submissions.parquet").collect()}
    held = {r.unique_id for r in spark.read.parquet(f"{odd}/post_sink.parquet").select("unique_id").collect()}
    last = spark.read.parquet(f"{odd}/load_ledger.parquet").agg(F.max("batch_id")).first()[0]
    first = {}
    for request in sorted(sent, key=lambda r: (order[r], r)):
        first.setdefault(sent[request]["unique_id"], sent[request])
    expected = {key: record for key, record in first.items() if key not in held}
    assert sorted(r.unique_id for r in rows) == sorted(expected)
    for row in rows:
        record = expected[row.unique_id]
        assert (row["index"], row.title, row.image_src, row.poster_name, row.batch_id) == (
            record["index"], record["title"], record["image_src"], None, last + 1)
