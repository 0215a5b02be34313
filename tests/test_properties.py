"""Laws the jobs must keep: nothing lost or duplicated, round trips, idempotence, partition independence."""

from __future__ import annotations

import json
import tempfile

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.domain import SOURCE_COLUMNS
from postlake.functions.json import to_messages
from postlake.operators.contract import validate
from postlake.plans import loads, messages
from postlake.plans.cleaning import clean_batch
from postlake.sources import read_lake_records, split_corrupt
from postlake.streaming.load import insert_new, read_sink
from tests.bruteforce import lake_lines, parse_record
from tests.compare import spark_rows

SLOW = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
json_values = st.recursive(st.none() | st.booleans() | st.integers(-2 ** 40, 2 ** 40) | st.text(max_size=6),
                           lambda c: st.lists(c, max_size=2) | st.dictionaries(st.text(max_size=3), c, max_size=2),
                           max_leaves=4)


@SLOW
@given(st.lists(st.one_of(st.text(max_size=20),
                          st.dictionaries(st.sampled_from(["index", "unique_id", "title", "downloaded", "x"]),
                                          json_values, max_size=5).map(json.dumps)), min_size=1, max_size=20))
def test_contract_splits_every_payload_once(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "n int, value string")
    accepted, rejected = validate(df, "value", keep=("n",))
    got = sorted([r.n for r in accepted.collect()] + [r.n for r in rejected.collect()])
    assert got == list(range(len(payloads)))
    assert all(r.errors for r in rejected.collect())


def test_encoded_rows_parse_back_exactly(spark, sf001):
    src = spark.read.parquet(f"{sf001}/post_source.parquet")
    odd = spark.createDataFrame([(1, "", None, "naïve 😀 \"q\" \\ \n\t ", None, None, "", None, None, 0, None, "")],
                                src.schema)
    rows = src.unionByName(odd)
    encoded = rows.select(to_messages(SOURCE_COLUMNS).alias("value"))
    assert encoded.filter(~F.col("value").rlike("^[\\x00-\\x7f]*$")).count() == 0
    back = encoded.select(F.from_json("value", src.schema).alias("r")).select("r.*")
    assert spark_rows(back) == spark_rows(rows.select(*SOURCE_COLUMNS))


def test_insert_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="idempotent-")
    spark.read.parquet(f"{sf001}/post_sink.parquet").write.parquet(f"{root}/sink")
    cleaned = messages.stream_clean_rows(spark, sf001)
    insert_new(spark, cleaned, f"{root}/sink", 401)
    after_first = read_sink(spark, f"{root}/sink").count()
    insert_new(spark, cleaned, f"{root}/sink", 402)
    assert read_sink(spark, f"{root}/sink").count() == after_first
    assert read_sink(spark, f"{root}/sink").filter("batch_id = 402").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/post_lake.parquet")

    def snapshot(parts):
        good, _ = split_corrupt(read_lake_records(objects.repartition(parts)))
        return spark_rows(clean_batch(good))

    assert snapshot(1) == snapshot(7)
    log = spark.read.parquet(f"{sf001}/post_messages.parquet")
    a = spark_rows(messages.parse_messages(log.repartition(1)))
    b = spark_rows(messages.parse_messages(log.repartition(5)))
    assert a == b


def test_backfill_keeps_the_earliest_record(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    sink_keys = {r["unique_id"] for r in pq.read_table(f"{tables}/post_sink.parquet").to_pylist()}
    text = ["unique_id", "title", "description", "poster_name", "follower_count", "tag_list", "is_image_or_video",
            "image_src", "save_location", "category"]
    best = {}
    for o in pq.read_table(f"{tables}/post_lake.parquet").to_pylist():
        for n, line in enumerate(lake_lines(o["body"])):
            rec, corrupt = parse_record(line, text, ["index", "downloaded"])
            if corrupt or rec["unique_id"] is None or rec["unique_id"] in sink_keys:
                continue
            rank = (o["last_modified"], o["object_key"], n)
            if rec["unique_id"] not in best or rank < best[rec["unique_id"]][0]:
                best[rec["unique_id"]] = (rank, rec)
    got = {r.unique_id: (r.title, r["index"], r.poster_name) for r in loads.backfill_sink_from_lake(spark, tables).collect()}
    assert got == {k: (v["title"], v["index"], v["poster_name"]) for k, (_, v) in best.items()}
