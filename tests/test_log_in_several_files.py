"""Jobs over a message log of several files: the number of micro-batches does not follow that of the files."""

from __future__ import annotations

import glob
import tempfile

import pytest

from postlake import catalog
from postlake.domain import LEDGER_SCHEMA, SINK_SCHEMA
from postlake.streaming import jobs
from tests.streams import add_file, envelopes, post


@pytest.fixture(scope="module")
def tables(spark):
    root = tempfile.mkdtemp(prefix="log-files-")
    for start in (0, 10, 20):
        add_file(spark, f"{root}/post_messages.parquet", envelopes([post(f"k{start}"), post("again", start)], start))
    spark.createDataFrame([], SINK_SCHEMA).write.parquet(f"{root}/post_sink.parquet")
    spark.createDataFrame([("earlier", 0, 400)], LEDGER_SCHEMA).write.parquet(f"{root}/load_ledger.parquet")
    return root


def _written(spark, job: str) -> list[str]:
    """The micro-batch folders that the runs of a job have written."""
    return glob.glob(f"{catalog.work_root(spark).removeprefix('file:')}/{job}-*/*/epoch=*")


def _runs_in_one_micro_batch(spark, tables, job) -> list:
    before = _written(spark, job.__name__)
    rows = job(spark, tables).collect()
    assert len(_written(spark, job.__name__)) == len(before) + 1
    return rows


def test_category_counts_take_all_waiting_files_at_once(spark, tables):
    rows = _runs_in_one_micro_batch(spark, tables, jobs.category_counts_stream)
    assert [(r.category, r.messages) for r in rows] == [("art", 6)]


def test_hourly_counts_take_all_waiting_files_at_once(spark, tables):
    # One more micro-batch without rows follows, in which the watermark moves on.
    before = _written(spark, "hourly_message_counts_stream")
    rows = jobs.hourly_message_counts_stream(spark, tables).collect()
    assert [(r.messages, r.valid_keyed) for r in rows] == [(6, 6)]
    assert len(_written(spark, "hourly_message_counts_stream")) <= len(before) + 2


def test_load_reads_the_table_once(spark, tables):
    rows = jobs.stream_insert_new_posts(spark, tables).collect()
    assert sorted((r.unique_id, r.batch_id) for r in rows) == [("again", 401), ("k0", 401), ("k10", 401), ("k20", 401)]


def test_key_exclusion_reads_the_table_once(spark, tables):
    rows = _runs_in_one_micro_batch(spark, tables, jobs.exclude_known_keys_stream)
    assert sorted(r.offset for r in rows) == [0, 1, 10, 11, 20, 21]
