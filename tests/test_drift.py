"""Field types per day, on small made-up records and against a plain Python count."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from postlake.plans.drift import field_types, payload_schema_drift, schema_drift


def test_types_of_odd_records(spark):
    texts = {
        '{"a":1,"b":1.0,"c":1e3,"d":"x","e":null,"f":{"a":"y"},"g":[1],"h":true}':
            dict(a="integer", b="decimal", c="decimal", d="string", e="null", f="object", g="array", h="boolean"),
        ' {"a":"first","a":2} \n': dict(a="integer"),
        '{"a":12345678901234567890,"b":12345678901234567890.0,"c":1234567890123456789012345678901234567890123,"x.y":-0}':
            {"a": "integer", "b": "decimal", "c": "integer", "x.y": "integer"},
        "{}": {None: None}, "[1]": {}, '{"a":1}{"a":1}': {}, '{"a":1': {}, "null": {}, "": {}, "{'a':1}": {},
    }
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string").selectExpr("text as id", "text")
    found = {}
    for row in field_types(df, "text", ("id",)).collect():
        found.setdefault(row.id, {})[row.field] = row.type
    assert found == {text: types for text, types in texts.items() if types}


def test_new_and_vanished_fields(spark):
    rows = [("s", 1, "a", "string"), ("s", 1, "a", "string"), ("s", 3, "a", "integer"), ("s", 5, None, None), ("t", 5, "a", "string")]
    typed = spark.createDataFrame([(s, dt.date(2026, 1, d), f, t) for s, d, f, t in rows],
                                  "source string, day date, field string, type string")
    assert sorted((r.source, r.day.day, r.type, r.records, r.previous_records) for r in schema_drift(typed).collect()) == [
        ("s", 1, "string", 2, 0), ("s", 3, "integer", 1, 0), ("s", 3, "string", 0, 2), ("s", 5, "integer", 0, 1), ("t", 5, "string", 1, 0)]


def test_message_fields_equal_a_plain_count(spark, odd):
    counts: Counter = Counter()
    names = {str: "string", bool: "boolean", int: "integer", float: "decimal", dict: "object", list: "array", type(None): "null"}

    def constant(text):
        raise ValueError(text)

    for row in spark.read.parquet(f"{odd}/post_messages.parquet").selectExpr("value", "cast(timestamp as string) t").collect():
        try:
            record = json.loads(bytes(row.value or b"").decode().strip("\t\n\r "), parse_constant=constant)
        except ValueError:
            continue
        if isinstance(record, dict):
            counts.update((row.t[:10], field, names[type(value)]) for field, value in record.items())
    found = payload_schema_drift(spark, odd).filter("source = 'message' and records > 0").collect()
    assert {(str(r.day), r.field, r.type): r.records for r in found} == dict(counts)
