"""Jobs checked against brute-force Python over the parsed rows, and stream jobs against batch jobs."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from postlake.domain import ALLOWED_CATEGORIES, ALLOWED_MEDIA, DESCRIPTION_PLACEHOLDER, SOURCE_COLUMNS
from postlake.plans import audits, batch, loads, messages, upstream
from postlake.streaming import jobs
from tests.compare import diff, normalize, spark_rows

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _order(r):
    return (r["timestamp"], r["partition"], r["offset"])


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_dedup_posts_by_key(spark, tables):
    clean = _rows(messages.stream_clean_rows(spark, tables))
    best = {}
    for r in clean:
        if r["unique_id"] not in best or _order(r) < _order(best[r["unique_id"]]):
            best[r["unique_id"]] = r
    got = {r["unique_id"]: _order(r) for r in _rows(messages.dedup_posts_by_key(spark, tables))}
    assert got == {k: _order(v) for k, v in best.items()}


def test_insert_if_absent_equals_one_batch_stream(spark, tables):
    sink_keys = {r.unique_id for r in spark.read.parquet(f"{tables}/post_sink.parquet").collect()}
    clean = _rows(messages.stream_clean_rows(spark, tables))
    best = {}
    for r in clean:
        k = r["unique_id"]
        if k is not None and k not in sink_keys and (k not in best or _order(r) < _order(best[k])):
            best[k] = r
    inserted = _rows(loads.insert_if_absent(spark, tables))
    assert {r["unique_id"] for r in inserted} == set(best)
    assert all(r["batch_id"] == 401 and r["title"] == best[r["unique_id"]]["title"] for r in inserted)
    streamed = spark_rows(jobs.stream_insert_new_posts(spark, tables))
    assert streamed == spark_rows(loads.insert_if_absent(spark, tables))


def test_stream_jobs_equal_batch_forms(spark, tables):
    assert spark_rows(jobs.exclude_known_keys_stream(spark, tables)) == spark_rows(
        messages.exclude_known_keys(spark, tables))
    log = pq.read_table(f"{tables}/post_messages.parquet").to_pylist()
    env = spark_rows(jobs.read_message_envelopes(spark, tables))
    assert sum(env.values()) == len(log)
    archived = Counter(r.payload for r in jobs.archive_messages_to_lake(spark, tables).collect())
    expected = Counter(m["value"].decode("utf-8", errors="replace") for m in log if m["value"])
    assert archived == expected, diff(archived, expected)


def test_streaming_aggregates_equal_batch_counts(spark, tables):
    parsed = _rows(messages.parse_message_payloads(spark, tables))
    hourly = defaultdict(lambda: [0, 0, 0])
    for r in parsed:
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        hourly[h][0] += 1
        hourly[h][1] += r["_corrupt_record"] is not None
        hourly[h][2] += r["_corrupt_record"] is None and r["unique_id"] is not None
    got = {r["window_start"]: [r["messages"], r["corrupt"], r["valid_keyed"]]
           for r in _rows(jobs.hourly_message_counts_stream(spark, tables))}
    assert got == dict(hourly)
    clean = _rows(messages.stream_clean_rows(spark, tables))
    cats = defaultdict(list)
    for r in clean:
        cats[r["category"][0] if r["category"] else None].append(r)
    got = {r["category"]: (r["messages"], r["outliers"], r["first_seen"], r["last_seen"])
           for r in _rows(jobs.category_counts_stream(spark, tables))}
    want = {k: (len(v), sum(x["category_outlier"] is not None for x in v), min(x["timestamp"] for x in v),
                max(x["timestamp"] for x in v)) for k, v in cats.items()}
    assert got == want


def test_log_reports(spark, tables):
    parsed = _rows(messages.parse_message_payloads(spark, tables))
    valid = [r for r in parsed if r["_corrupt_record"] is None and r["unique_id"] is not None]
    by_key = defaultdict(list)
    for r in valid:
        by_key[r["unique_id"]].append(r)
    counts = sorted(((-len(v), k) for k, v in by_key.items()))[:10]
    top = _rows(messages.top_posts_by_message_count(spark, tables))
    assert [(r["rank"], r["unique_id"], r["messages"]) for r in top] == [
        (i + 1, k, -n) for i, (n, k) in enumerate(counts)]
    assert all(r["titles"] == len({x["title"] for x in by_key[r["unique_id"]] if x["title"] is not None}) for r in top)
    edits = {}
    for k, v in by_key.items():
        titled = [x for x in v if x["title"] is not None]
        if len({x["title"] for x in titled}) > 1:
            titled.sort(key=_order)
            edits[k] = (len({x["title"] for x in titled}), len(titled), titled[0]["title"], titled[-1]["title"])
    got = {r["unique_id"]: (r["versions"], r["messages"], r["first_title"], r["last_title"])
           for r in _rows(messages.title_edit_versions(spark, tables))}
    assert got == edits
    n = len(valid)
    hitters = {r["unique_id"]: r["approx_messages"] for r in _rows(messages.approx_heavy_hitter_posts(spark, tables))}
    for k, v in by_key.items():
        if len(v) >= 0.01 * n:
            assert k in hitters
    for k, est in hitters.items():
        assert len(by_key[k]) >= 0.005 * n and abs(est - len(by_key[k])) <= 0.005 * n
    rejects = messages.stream_message_rejects(spark, tables).count()
    assert rejects == sum(1 for r in parsed if r["_corrupt_record"] is not None or r["unique_id"] is None)


def test_snapshot_reports(spark, tables):
    snap = _rows(batch.snapshot(spark, tables))
    by_cat = defaultdict(list)
    for r in snap:
        by_cat[r["category"]].append(r)
    stats = {r["category"]: r for r in _rows(batch.follower_stats_by_category(spark, tables))}
    for cat, rows in by_cat.items():
        f = [r["follower_count"] for r in rows if r["follower_count"] is not None]
        s = stats[cat]
        assert (s["rows"], s["counted"], s["min_followers"], s["max_followers"], s["sum_followers"]) == (
            len(rows), len(f), min(f, default=None), max(f, default=None), sum(f) if f else None)
    q = {r["category"]: r for r in _rows(batch.approx_follower_quantiles(spark, tables))}
    for cat, rows in by_cat.items():
        f = sorted(r["follower_count"] for r in rows if r["follower_count"] is not None)
        if not f:
            continue
        tol = max(1, 0.01 * len(f))
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[cat][name]
            ranks = [i + 1 for i, x in enumerate(f) if x == v]
            assert ranks and min(abs(rk - p * len(f)) for rk in ranks) <= tol + 1
    posts = {r["category"]: (r["rows"], r["posts"]) for r in _rows(batch.category_post_counts(spark, tables))}
    assert posts == {c: (len(v), len({r["unique_id"] for r in v if r["unique_id"] is not None}))
                     for c, v in by_cat.items()}
    for r in _rows(batch.media_type_by_category(spark, tables)):
        keys = {x["unique_id"] for x in by_cat[r["category"]]
                if x["is_image_or_video"] == r["is_image_or_video"] and x["unique_id"] is not None}
        all_keys = {x["unique_id"] for x in by_cat[r["category"]] if x["unique_id"] is not None}
        assert r["posts"] == len(keys) and r["share"] == pytest.approx(len(keys) / len(all_keys))
    preview = _rows(batch.preview_clean_posts(spark, tables))

    def key(r):
        cols = ["unique_id", "index", "title", "follower_count", "description", "tag_list", "image_src",
                "save_location", "category", "is_image_or_video"]
        return [(r[c] is None, r[c] if r[c] is not None else 0) for c in cols]

    want = sorted(snap, key=key)[:20]
    assert [r["rank"] for r in preview] == list(range(1, len(want) + 1))
    assert [key(r) for r in sorted(preview, key=lambda r: r["rank"])] == [key(r) for r in want]


def test_lake_reports(spark, tables):
    good = [r for r in _rows(batch.read_lake_records_query(spark, tables)) if r["_corrupt_record"] is None]
    profile = {r["field"]: r for r in _rows(batch.lake_quality_profile(spark, tables))}
    assert len(profile) == 11
    for field in ["category", "is_image_or_video", "description", "index"]:
        vals = [r[field] for r in good]
        p = profile[field]
        assert p["records"] == len(good) and p["nulls"] == sum(v is None for v in vals)
        assert p["distinct_values"] == len({v for v in vals if v is not None})
    assert profile["category"]["invalid"] == sum(
        1 for r in good if r["category"] is not None and r["category"] not in ALLOWED_CATEGORIES)
    assert profile["is_image_or_video"]["invalid"] == sum(
        1 for r in good if r["is_image_or_video"] is not None and r["is_image_or_video"] not in ALLOWED_MEDIA)
    assert profile["description"]["invalid"] == sum(1 for r in good if r["description"] == DESCRIPTION_PLACEHOLDER)
    assert profile["index"]["empties"] == 0
    distinct = spark_rows(batch.distinct_lake_rows(spark, tables))
    assert set(distinct.values()) == {1}
    assert len(distinct) == len({tuple(normalize(r[c]) for c in batch.SNAPSHOT_COLUMNS) for r in good})
    raw = batch.batch_raw_snapshot(spark, tables).count()
    quarantine = batch.lake_corrupt_quarantine(spark, tables).collect()
    assert raw == len(good) + len(quarantine) and all(q.errors for q in quarantine)


def test_upstream_jobs(spark, tables):
    src = pq.read_table(f"{tables}/post_source.parquet").to_pylist()
    copy = spark_rows(upstream.snapshot_source_table(spark, tables, num_ranges=5))
    assert copy == Counter(tuple(normalize(r[c]) for c in SOURCE_COLUMNS) for r in src)
    assert spark_rows(upstream.snapshot_source_table(spark, tables, num_ranges=1)) == copy
    encoded = {r["index"]: json.loads(r["value"]) for r in upstream.encode_posts_as_json(spark, tables).collect()}
    assert all(r.value.isascii() for r in upstream.encode_posts_as_json(spark, tables).collect())
    assert encoded == {r["index"]: {c: r[c] for c in SOURCE_COLUMNS} for r in src}
    sample = _rows(upstream.sample_source_with_replacement(spark, tables))
    assert sorted(r["draw"] for r in sample) == list(range(11001))
    low = sum(1 for r in sample if r["index"] < sorted(x["index"] for x in src)[len(src) // 2])
    q = (len(src) // 2) / len(src)
    assert abs(low - 11001 * q) <= 5 * (11001 * q * (1 - q)) ** 0.5 + 1


def test_loads_and_audits(spark, tables):
    sink = pq.read_table(f"{tables}/post_sink.parquet").to_pylist()
    clean = _rows(messages.stream_clean_rows(spark, tables))
    latest = {}
    for r in clean:
        k = r["unique_id"]
        if k is not None and (k not in latest or _order(r) > _order(latest[k])):
            latest[k] = r
    standing = {}
    for r in sink:
        k = r["unique_id"]
        if k is not None and (k not in standing or r["batch_id"] > standing[k]["batch_id"]):
            standing[k] = r
    merged = {r["unique_id"]: r for r in _rows(loads.merge_latest_post_versions(spark, tables))}
    assert set(merged) == set(latest) | set(standing)
    for k, r in merged.items():
        if k in latest:
            assert r["batch_id"] == 401 and r["title"] == latest[k]["title"]
        else:
            assert r["batch_id"] == standing[k]["batch_id"]
    snap_keys = {r.unique_id for r in batch.snapshot(spark, tables).collect() if r.unique_id is not None}
    sink_keys = {r["unique_id"] for r in sink if r["unique_id"] is not None}
    rec = {r.unique_id: r.side for r in audits.lake_sink_reconciliation(spark, tables).collect()}
    assert rec == {**{k: "lake_only" for k in snap_keys - sink_keys}, **{k: "sink_only" for k in sink_keys - snap_keys}}
    backfill = _rows(loads.backfill_sink_from_lake(spark, tables))
    assert backfill and all(r["batch_id"] == 401 and r["unique_id"] not in sink_keys for r in backfill)
    assert len({r["unique_id"] for r in backfill}) == len(backfill)


def test_own_reports(spark, tables):
    parsed = _rows(messages.parse_message_payloads(spark, tables))
    n = len(parsed)
    reasons = {r["reason"]: r["messages"] for r in _rows(messages.stream_reject_reason_counts(spark, tables))}
    assert sum(reasons.values()) == sum(1 for r in parsed if r["_corrupt_record"] is not None or r["unique_id"] is None)
    assert all(0 < r["share"] <= 1 for r in _rows(messages.stream_reject_reason_counts(spark, tables)))
    assert n > 0
    clean = [r for r in _rows(messages.stream_clean_rows(spark, tables))
             if r["unique_id"] is not None and r["follower_count"] is not None]
    by_key = defaultdict(list)
    for r in clean:
        by_key[r["unique_id"]].append(r)
    want = {}
    for k, v in by_key.items():
        counts = {x["follower_count"] for x in v}
        if len(counts) > 1:
            v.sort(key=lambda x: (_order(x), x["follower_count"]))
            want[k] = (len(counts), len(v), min(counts), max(counts), v[0]["follower_count"], v[-1]["follower_count"])
    got = {r["unique_id"]: (r["versions"], r["messages"], r["min_followers"], r["max_followers"], r["first_followers"],
                            r["last_followers"]) for r in _rows(messages.follower_count_drift(spark, tables))}
    assert got == want
    lake = pq.read_table(f"{tables}/post_lake.parquet").to_pylist()
    bodies = defaultdict(list)
    for o in lake:
        bodies[o["body"]].append(o)
    want = Counter()
    for v in bodies.values():
        if len(v) > 1:
            first = min(v, key=lambda o: (o["last_modified"], o["object_key"]))
            want[(first["object_key"], len(v))] += 1
    got = Counter((r["first_object"], r["copies"]) for r in _rows(batch.lake_duplicate_bodies(spark, tables)))
    assert got == want
