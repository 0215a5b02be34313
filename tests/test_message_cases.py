"""Twelve made-up messages, each a small change of one base record, sent through every path."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from postlake.operators.contract import validate
from postlake.plans.batch import run_batch
from postlake.domain import ENVELOPE_SCHEMA
from postlake.sources import lake_rejects, message_stream, parse_messages, reject_columns, with_payload
from postlake.sources.messages import kafka_options, load_trigger
from postlake.streaming.load import read_sink, start_load
from tests.streams import add_file, envelopes, post

BASE = {"category": "art", "index": 1, "unique_id": "u1", "title": "Ink study", "description": "Brush work",
        "follower_count": "25k", "tag_list": "ink,paper", "is_image_or_video": "image",
        "image_src": "https://img.example/1.jpg", "downloaded": 1, "save_location": "/data/art"}


def _case(**changes):
    record = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            record.pop(k)
        else:
            record[k] = v
    return json.dumps(record)


MESSAGES = [
    _case(),
    _case(),
    _case(downloaded=0),
    _case(title="Edited"),
    _case(unique_id="u2", category="Art"),
    _case(unique_id="u3", is_image_or_video="gif"),
    _case(unique_id="u4", description="No description available Story format"),
    _case(unique_id="u5", index="7"),
    _case(unique_id="u6", title=...),
    _case(unique_id="u7", poster_name="ana"),
    _case(unique_id=None),
    '{"category": "art"',
]


def test_contract(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(MESSAGES)], "n int, value string")
    accepted, rejected = validate(df, "value", keep=("n",))
    acc = {r.n: r for r in accepted.collect()}
    rej = {r.n: r.errors for r in rejected.collect()}
    assert len(acc) == 9 and rej == {8: ["title"], 10: ["unique_id"], 11: ["body"]}
    assert acc[7]["index"] == 7 and "poster_name" not in accepted.columns


def test_batch(spark):
    root = tempfile.mkdtemp(prefix="cases-")
    when = dt.datetime(2026, 6, 1)
    objects = spark.createDataFrame([(f"lake/message_{i}.json", when, m) for i, m in enumerate(MESSAGES)],
                                    "object_key string, last_modified timestamp, body string")
    objects.write.parquet(f"{root}/lake")
    run_batch(spark, f"{root}/lake", f"{root}/snapshot", f"{root}/rejects")
    snap = spark.read.parquet(f"{root}/snapshot").collect()
    assert len(snap) == 6
    assert sorted(r.object_key for r in spark.read.parquet(f"{root}/rejects").collect()) == [
        "lake/message_11.json", "lake/message_7.json"]
    u4 = [r for r in snap if r.unique_id == "u4"][0]
    assert u4.description is None and u4.follower_count == 25000 and u4.tag_list == "inkpaper"
    assert sum(1 for r in snap if r.unique_id is None) == 1


def test_stream_one_batch(spark):
    root = tempfile.mkdtemp(prefix="cases-")
    add_file(spark, f"{root}/inbox", envelopes(MESSAGES, 0))
    stream = message_stream(spark, f"{root}/inbox", fmt="parquet")
    start_load(stream, f"{root}/sink", f"{root}/ledger", f"{root}/rejects", f"{root}/ck",
               {"availableNow": True}).awaitTermination()
    sink = {r.unique_id: r for r in read_sink(spark, f"{root}/sink").collect()}
    assert sorted(sink) == ["u1", "u2", "u3", "u4", "u6", "u7"]
    assert sink["u2"].category is None and sink["u2"].category_outlier == "Art"
    assert sink["u4"].description == "No description available Story format"
    assert sink["u7"].poster_name == "ana" and sink["u1"].category == ["art"]
    assert spark.read.parquet(f"{root}/rejects").count() == 3


def test_repeated_fields_and_numbers_as_text(spark):
    # Made-up records: a field given twice takes its last value, and numbers in text fields stay as sent.
    payloads = ['{"unique_id":"a","index":"x","index":5}', '{"unique_id":"a","index":5,"index":"x"}',
                '{"unique_id":"a","follower_count":1.50,"title":"1.5"}', '{"unique_id":"a","follower_count" : 1E3 , "index":null}',
                '{"unique_id":"a","title":"say \\"title\\": 2.50","index":7.0}', '{"unique_id":true,"title":-0.10,"title":2.0}']
    found = [tuple(r) for r in parse_messages(spark.createDataFrame(envelopes(payloads, 0), ENVELOPE_SCHEMA)).orderBy("offset")
             .select("unique_id", "index", "title", "follower_count", F.col("_corrupt_record").isNotNull()).collect()]
    assert found == [("a", 5, None, None, False), (None, None, None, None, True), ("a", None, "1.5", "1.50", False),
                     ("a", None, None, "1E3", False), (None, None, None, None, True), ("true", None, "2.0", None, False)]
    objects = spark.createDataFrame([(str(k), p) for k, p in enumerate(payloads)], "object_key string, body string")
    assert {r.object_key: r.errors for r in lake_rejects(objects).collect()} == {"1": ["index_not_int32"], "4": ["index_not_int32"]}


def test_a_load_is_due_by_count_or_by_time():
    options = kafka_options({"subscribe": "posts", "startingOffsets": "latest"})
    assert options == {"subscribe": "posts", "startingOffsets": "latest", "minOffsetsPerTrigger": "1000",
                       "maxOffsetsPerTrigger": "1000", "maxTriggerDelay": "1s"}
    assert "maxTriggerDelay" not in kafka_options({}, max_per_trigger=None)
    assert load_trigger("kafka") == {"processingTime": "0 seconds"}


def test_accepted_messages_are_not_kept_a_second_time_as_text(spark):
    # The second payload is cut off on purpose.
    messages = spark.createDataFrame(envelopes([post("a"), '{"unique_id": "b"', post(None)], 0), ENVELOPE_SCHEMA)
    parsed = with_payload(messages.select("offset", "value"))
    rows = parsed.select("offset", *reject_columns(parsed)).orderBy("offset").collect()
    assert [(r.payload is None, r.errors) for r in rows] == [
        (True, None), (False, ["malformed_json"]), (False, ["missing_unique_id"])]
