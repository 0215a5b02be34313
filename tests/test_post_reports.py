"""Histories, traces and repairs of posts, checked against plain Python over the parsed rows."""

from __future__ import annotations

import datetime
import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postlake.functions import normalized_tags
from postlake.plans import audits, ingest, loads, messages, upstream
from postlake.plans.cleaning import clean_stream
from postlake.sources.lake import read_lake_records


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_versions_follow_each_change(spark, tables):
    posts = defaultdict(list)
    for r in rows(messages.stream_clean_rows(spark, tables)):
        if r["unique_id"] is not None:
            posts[r["unique_id"]].append(r)
    expected = []
    for key, found in posts.items():
        found.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        versions = []
        for r in found:
            state = {c: r[c] for c in messages.VERSIONED_COLUMNS}
            if not versions or versions[-1][1] != state:
                versions.append((r["timestamp"], state))
        ends = [start for start, _ in versions[1:]] + [None]
        expected += [{"unique_id": key, "version": n, "valid_from": start, "valid_to": end, **state}
                     for n, ((start, state), end) in enumerate(zip(versions, ends), 1)]
    got = rows(messages.post_version_history(spark, tables))
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_related_tags(spark, tables):
    posts = defaultdict(set)
    source = spark.read.parquet(f"{tables}/post_source.parquet").select("unique_id", normalized_tags("tag_list").alias("t"))
    for r in source.filter("unique_id is not null").collect():
        posts[r.unique_id].update(r.t)
    single = Counter(t for tags in posts.values() for t in tags)
    pairs = Counter(p for tags in posts.values() for p in combinations(sorted(tags), 2))
    got = {(r["tag_a"], r["tag_b"]): (r["posts"], r["lift"]) for r in rows(upstream.related_tags(spark, tables))}
    assert {p: n for p, (n, _) in got.items()} == dict(pairs)
    assert all(abs(lift - n * len(posts) / (single[a] * single[b])) < 1e-9 * lift for (a, b), (n, lift) in got.items())


def test_hourly_rejects_name_every_fault(spark, tables):
    expected = Counter()
    for r in spark.read.parquet(f"{tables}/post_messages.parquet").select("value", "timestamp").collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        try:
            record = json.loads(bytes(r.value).decode()) if r.value is not None else None
        except ValueError:
            record = None
        if not isinstance(record, dict):
            expected[hour, "body"] += 1
            continue
        index = record.get("index")
        if index is not None and (type(index) is not int or not -2**31 <= index < 2**31):
            expected[hour, "index"] += 1
        if record.get("unique_id") is None:
            expected[hour, "unique_id"] += 1
    got = {(r["hour"], r["reason"]): r["rejects"] for r in rows(messages.stream_rejects_by_reason_hourly(spark, tables))}
    assert got == dict(expected)


def test_lake_days_against_the_table(spark, tables):
    stored = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/post_sink.parquet").collect():
        stored[r.unique_id].add(r.category and tuple(r.category))
    lake = read_lake_records(spark.read.parquet(f"{tables}/post_lake.parquet"), keep=("last_modified",))
    lake = clean_stream(lake.select("*", F.lit(0).alias("partition"), F.lit(0).alias("offset"),
                                    F.lit(None).alias("poster_name"), F.col("last_modified").alias("timestamp")))
    days = defaultdict(lambda: defaultdict(set))
    for r in lake.filter("unique_id is not null").collect():
        days[r.timestamp.date()][r.unique_id].add(r.category and tuple(r.category))
    expected = {}
    for day, keys in days.items():
        kinds = Counter("not_loaded" if k not in stored else "loaded" if found & stored[k] else "other_category"
                        for k, found in keys.items())
        expected[day] = {"keys": len(keys)} | {k: kinds[k] for k in ("loaded", "not_loaded", "other_category")}
    got = {r.pop("day"): r for r in rows(audits.lake_to_sink_daily_reconciliation(spark, tables))}
    assert got == expected and all(type(day) is datetime.date for day in got)


def test_trace_counts_each_stage(spark, tables):
    def keys(df):
        return Counter(r.unique_id for r in df.filter("unique_id is not null").collect())

    valid = messages.parse_message_payloads(spark, tables).select("partition", "offset", "unique_id").distinct()
    stages = {"source": keys(spark.read.parquet(f"{tables}/post_source.parquet")),
              "accepted": keys(ingest.check_submissions(spark.read.parquet(f"{tables}/post_submissions.parquet")).filter("accepted")),
              "messages": keys(valid), "loaded": keys(spark.read.parquet(f"{tables}/post_sink.parquet")),
              "lake": keys(read_lake_records(spark.read.parquet(f"{tables}/post_lake.parquet")))}
    got = {r.pop("unique_id"): r for r in rows(audits.post_stage_trace(spark, tables))}
    assert got == {k: {s: n[k] for s, n in stages.items()} for k in set().union(*stages.values())}


def test_repair_keeps_first_loads_and_mends_old_values(spark, tables):
    table = spark.read.parquet(f"{tables}/post_sink.parquet")
    objects = spark.read.parquet(f"{tables}/post_lake.parquet")
    first = {}
    for r in rows(table.filter("unique_id is not null")):
        first[r["unique_id"]] = min(r["batch_id"], first.get(r["unique_id"], r["batch_id"]))
    fixed = loads.repair_incremental_table(spark, tables)
    got = rows(fixed)
    assert {r["unique_id"]: r["batch_id"] for r in got} == first and len(got) == len(first)
    texts = {}
    for r in sorted(rows(loads.lake_posts(objects)), key=lambda r: (r["last_modified"], r["object_key"], r["line_no"])):
        if r["category"] is not None:
            texts.setdefault(r["unique_id"], r["category"])
    old = [r for r in got if r["batch_id"] <= 240 and r["unique_id"] in texts]
    assert all(texts[r["unique_id"]] == (r["category"][0] if r["category"] else r["category_outlier"]) for r in old)
    assert sorted(map(repr, rows(loads.repaired(fixed, objects, 240)))) == sorted(map(repr, got))
