"""Physical plans: no Python evaluation, filters and projections reach the scan, no funnel to one task."""

from __future__ import annotations

import inspect

import pytest

from postlake.plans import audits, batch, ingest, loads, messages, upstream
from postlake.plans.cleaning import clean_stream
from postlake.sources import parse_messages
from postlake.streaming.load import new_rows, read_sink

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "MapInArrow", "AggregateInPandas", "WindowInPandas")

JOBS = [fn for mod in (audits, batch, ingest, loads, messages, upstream)
        for name, fn in inspect.getmembers(mod, inspect.isfunction)
        if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in ("main", "run_batch", "snapshot")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_filter_and_projection_reach_the_scan(spark, sf0001):
    plan = _plan(upstream.parse_follower_count(spark, sf0001).filter("index > 500"))
    assert "PushedFilters: [IsNotNull(index), GreaterThan(index,500)]" in plan
    assert "ReadSchema: struct<index:bigint,follower_count:string>" in plan
    lake = _plan(batch.snapshot(spark, sf0001))
    assert "ReadSchema: struct<object_key:string,body:string>" in lake or "ReadSchema: struct<body:string>" in lake


def test_cleaning_paths_stay_parallel(spark, sf0001):
    cleaned = clean_stream(parse_messages(spark.read.parquet(f"{sf0001}/post_messages.parquet")))
    for df in (batch.snapshot(spark, sf0001), cleaned,
               new_rows(cleaned, read_sink(spark, f"{sf0001}/post_sink.parquet"), 1)):
        assert "SinglePartition" not in _plan(df)


def test_parse_runs_once_per_row(spark, sf0001):
    plan = _plan(messages.stream_clean_rows(spark, sf0001).filter("unique_id IS NOT NULL"))
    assert plan.count("from_json(") == 1


def test_decoded_text_is_valid_utf8(spark, sf001):
    # Payloads with invalid byte sequences exist in the log; decoded text must still convert via Arrow.
    from postlake.streaming import jobs

    for df in (messages.parse_message_payloads(spark, sf001), jobs.read_message_envelopes(spark, sf001),
               messages.stream_message_rejects(spark, sf001)):
        assert len(df.toPandas()) == df.count()


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(upstream.top_tags_per_category(spark, sf0001))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial != -1 and plan.find("Exchange hashpartitioning(category") < plan.rfind(
        "WindowGroupLimit")
