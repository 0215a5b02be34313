"""The JSON-reading jobs against brute-force Python statements of their rules, row by row."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from postlake.domain import CONTRACT_FIELDS, CONTRACT_INT_FIELDS, LAKE_COLUMNS, PAYLOAD_COLUMNS
from postlake.plans import batch, ingest, messages
from tests import bruteforce as bf
from tests.compare import diff, normalize, spark_rows

SCALES = ["sf0.01", "odd"]


def _table(tables: str, name: str):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _decode(value: bytes | None):
    if value is None:
        return None, False
    try:
        return value.decode("utf-8"), True
    except UnicodeDecodeError:
        return value.decode("utf-8", errors="replace"), False


@pytest.mark.parametrize("scale", SCALES)
def test_read_lake_records(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    text = [c for c in LAKE_COLUMNS if c not in ("index", "downloaded")]
    expected = Counter()
    for obj in _table(tables, "post_lake"):
        for line in bf.lake_lines(obj["body"]):
            rec, corrupt = bf.parse_record(line, text, ["index", "downloaded"])
            values = [None] * len(LAKE_COLUMNS) if corrupt else [rec[c] for c in LAKE_COLUMNS]
            expected[tuple(normalize(v) for v in [obj["object_key"], *values, line if corrupt else None])] += 1
    got = spark_rows(batch.read_lake_records_query(spark, tables))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_message_payloads(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    text = [c for c in PAYLOAD_COLUMNS if c != "index"]
    expected = Counter()
    for m in _table(tables, "post_messages"):
        decoded, ok = _decode(m["value"])
        rec, corrupt = bf.parse_record(decoded if ok else None, text, ["index"])
        values = [None] * len(PAYLOAD_COLUMNS) if corrupt else [rec[c] for c in PAYLOAD_COLUMNS]
        flag = (decoded if decoded is not None else "") if corrupt else None
        expected[tuple(normalize(v) for v in [m["partition"], m["offset"], m["timestamp"], *values, flag])] += 1
    got = spark_rows(messages.parse_message_payloads(spark, tables))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_message_contract(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    expected = Counter()
    for m in _table(tables, "post_messages"):
        decoded, ok = _decode(m["value"])
        rec, errors = bf.check_contract(decoded if ok else None, None, CONTRACT_INT_FIELDS, CONTRACT_FIELDS)
        if rec is not None:
            expected[tuple(normalize(v) for v in [m["partition"], m["offset"], *[rec[f] for f in CONTRACT_FIELDS]])] += 1
    got = spark_rows(messages.validate_message_contract(spark, tables))
    assert got == expected, diff(got, expected)


def _json_content(content_type: str | None) -> bool:
    if content_type is None:
        return False
    media = content_type.split(";")[0].strip().lower()
    return media == "application/json" or media.endswith("+json")


@pytest.mark.parametrize("scale", SCALES)
def test_submission_rejects_and_ingest(spark, data_dir, scale):
    import json

    tables = f"{data_dir}/{scale}"
    rejected, accepted = Counter(), Counter()
    for s in _table(tables, "post_submissions"):
        rec, errors = bf.check_contract(s["body"], None, CONTRACT_INT_FIELDS, CONTRACT_FIELDS)
        if not _json_content(s["content_type"]):
            rec, errors = None, ["body"]
        if rec is None:
            rejected[(s["request_id"], s["body"], tuple(errors))] += 1
        else:
            accepted[(s["request_id"], tuple(sorted(rec.items())))] += 1
    got_rej = spark_rows(ingest.submission_rejects(spark, tables))
    assert got_rej == rejected, diff(got_rej, rejected)
    published = ingest.ingest_submissions(spark, tables).collect()
    assert all(r.value.isascii() for r in published)
    got_acc = Counter((r.request_id, tuple(sorted(json.loads(r.value).items()))) for r in published)
    assert got_acc == accepted, diff(got_acc, accepted)


@pytest.mark.parametrize("scale", SCALES)
def test_submission_reports(spark, data_dir, scale):
    from collections import defaultdict

    tables = f"{data_dir}/{scale}"
    subs = _table(tables, "post_submissions")
    hours = defaultdict(lambda: [0, 0, 0, set()])
    reasons = Counter()
    for s in subs:
        rec, errors = bf.check_contract(s["body"], None, CONTRACT_INT_FIELDS, CONTRACT_FIELDS)
        if not _json_content(s["content_type"]):
            rec, errors = None, ["body"]
        h = hours[s["received_at"].replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        if rec is None:
            h[2] += 1
            reasons.update(errors)
        else:
            h[1] += 1
            h[3].add(rec["unique_id"])
    want = {normalize(k): (v[0], v[1], v[2], len(v[3])) for k, v in hours.items()}
    got = {normalize(r["hour"]): (r["submissions"], r["accepted"], r["rejected"], r["distinct_keys"])
           for r in ingest.submission_acceptance_by_hour(spark, tables).collect()}
    assert got == want
    got = {r["reason"]: (r["submissions"], round(r["share"], 9))
           for r in ingest.reject_reason_counts(spark, tables).collect()}
    assert got == {k: (v, round(v / len(subs), 9)) for k, v in reasons.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_envelopes_and_profile(spark, data_dir, scale):
    from postlake.domain import ALLOWED_CATEGORIES, ALLOWED_MEDIA, DESCRIPTION_PLACEHOLDER
    from postlake.streaming import jobs
    from tests.test_functions import COUNTS

    tables = f"{data_dir}/{scale}"
    log = _table(tables, "post_messages")
    want = Counter()
    for m in log:
        key = None if m["key"] is None else m["key"].decode("utf-8", errors="replace")
        value = None if m["value"] is None else m["value"].decode("utf-8", errors="replace")
        want[tuple(normalize(v) for v in (key, value, m["topic"], m["partition"], m["offset"], m["timestamp"],
                                          m["timestampType"]))] += 1
    assert spark_rows(jobs.read_message_envelopes(spark, tables)) == want

    good = [r for r in batch.read_lake_records_query(spark, tables).collect() if r["_corrupt_record"] is None]
    known_counts = dict(COUNTS)
    from postlake.functions import parse_count
    from pyspark.sql import functions as F
    texts = sorted({r["follower_count"] for r in good if r["follower_count"] is not None})
    parsed = dict(spark.createDataFrame([(t,) for t in texts], "t string")
                  .select("t", parse_count(F.col("t")).alias("n")).collect()) if texts else {}
    assert all(parsed[t] == v for t, v in known_counts.items() if t in parsed)
    profile = {r["field"]: r.asDict() for r in batch.lake_quality_profile(spark, tables).collect()}
    for field in LAKE_COLUMNS:
        vals = [r[field] for r in good]
        if field == "category":
            invalid = sum(1 for v in vals if v is not None and v not in ALLOWED_CATEGORIES)
        elif field == "is_image_or_video":
            invalid = sum(1 for v in vals if v is not None and v not in ALLOWED_MEDIA)
        elif field == "follower_count":
            invalid = sum(1 for v in vals if v is not None and parsed[v] is None)
        elif field == "description":
            invalid = sum(1 for v in vals if v == DESCRIPTION_PLACEHOLDER)
        else:
            invalid = 0
        assert profile[field] == {"field": field, "records": len(vals), "nulls": sum(v is None for v in vals),
                                  "empties": sum(v == "" for v in vals), "invalid": invalid,
                                  "distinct_values": len({v for v in vals if v is not None})}


def test_text_after_an_object_is_corrupt(spark):
    # Deliberately corrupted text.
    good = '{"index": 1, "unique_id": "a"}'
    bodies = [good, f" {good}\t", f"{good} x", good + good, good + "}", good + "]", good + "] }", f"{good}, {good}", f"[{good}]"]
    rows = spark.createDataFrame([(k, bytearray(body.encode())) for k, body in enumerate(bodies)], "k int, value binary")
    from postlake.sources.messages import with_payload
    corrupt = {r.k: r["_corrupt_record"] is not None for r in with_payload(rows).collect()}
    assert corrupt == {k: k > 1 for k in range(len(bodies))}
