"""Records recovered from corrupt lines: made-up damage, and a search of all starts and ends in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import tempfile

from postlake.domain import CORRUPT, LAKE_COLUMNS
from postlake.plans.salvage import keyed_objects, salvage, salvage_lake_records
from postlake.sources import read_lake_records


def is_keyed(text: str) -> bool:
    try:
        record = json.loads(text)
    except ValueError:
        return False
    return text[:1] == "{" and text[-1:] == "}" and record.get("unique_id") is not None


def all_starts_and_ends(text: str) -> list[tuple[int, int]]:
    found, at = [], 0
    while at < len(text):
        end = next((e for e in range(at + 1, len(text) + 1) if is_keyed(text[at:e])), None)
        found += [(at, end)] if end else []
        at = end or at + 1
    return found


def test_every_start_and_end(spark):
    draw = random.Random(5)
    pieces = ['{"unique_id":"a"}', '{"unique_id":null}', '{"x":', "{", "}", "[", ",", "]", "\n", '"', '{"unique_id":1,"unique_id":null}',
              '{"y":{"unique_id":"in"}}', '{"unique_id":"{}","z":[{}]}', " ", "1"]
    for _ in range(400):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 7)))
        assert list(keyed_objects(text)) == all_starts_and_ends(text), text
    assert list(keyed_objects('{"a":' * 20_000)) == []


def test_damaged_objects(spark):
    bodies = {
        "spread": '{"unique_id":"1",\n"index":"12",\n\n"title":"a\\nb"}\n{"unique_id":"valid"}\n{"unique_id":"2"',
        "joined": '{"unique_id":"3","index":1.9,"follower_count":1.50}{"unique_id":"4","index":"x","downloaded":true}',
        "array": '[{"unique_id":"5"},{"unique_id":"5"},{"title":"no key"}]',
        # The valid line between keeps the two halves apart.
        "apart": '{"unique_id":\n{"unique_id":"valid"}\n"6"}',
        "fine": '{"unique_id":"valid"}\n\n', "blank": "", "null": None,
        "late": '{"unique_id":"7","title":"cut\n{"unique_id":7,"index":99999999999}',
    }
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    lake = spark.createDataFrame([(k, when, b) for k, b in bodies.items()], "object_key string, last_modified timestamp, body string")
    out = tempfile.mkdtemp(prefix="salvage-")
    rows = salvage(lake, f"{out}/lake", f"{out}/rejects").collect()
    found = sorted((r.object_key, r.position, r.unique_id, r["index"], r.downloaded, r.title, r.follower_count) for r in rows)
    assert found == [
        ("array", 1, "5", None, None, None, None), ("array", 2, "5", None, None, None, None),
        ("joined", 1, "3", 1, None, None, "1.50"), ("joined", 2, "4", None, 1, None, None),
        ("late", 1, "7", None, None, None, None), ("spread", 1, "1", 12, None, "a\nb", None)]
    rest = sorted(map(tuple, spark.read.parquet(f"{out}/rejects").collect()))
    assert rest == [("apart", '"6"}'), ("apart", '{"unique_id":'), ("array", ","), ("array", ',{"title":"no key"}]'), ("array", "["),
                    ("late", '{"unique_id":"7","title":"cut\n'), ("spread", '{"unique_id":"2"')]


def test_whole_lake(spark, odd):
    rows = salvage_lake_records(spark, odd).collect()
    lake = spark.read.parquet(f"{odd}/post_lake.parquet")
    corrupt: dict[str, set[str]] = {}
    for r in read_lake_records(lake).filter(f"{CORRUPT} is not null").select("object_key", CORRUPT).collect():
        corrupt.setdefault(r.object_key, set()).add(r[CORRUPT])
    expected = []
    for r in lake.filter(lake.object_key.isin(list(corrupt))).select("object_key", "body").collect():
        blocks = [[]]
        for line in re.split(r"\r\n|\r|\n", r.body):
            if line in corrupt[r.object_key]:
                blocks[-1].append(line)
            elif line.strip():
                blocks.append([])
        keys = [json.loads(text[a:b])["unique_id"] for text in map("\n".join, blocks) for a, b in keyed_objects(text)]
        expected += [(r.object_key, k, key if isinstance(key, str) else json.dumps(key)) for k, key in enumerate(keys, 1)]
    assert rows and rows[0].asDict().keys() == {"object_key", "position", *LAKE_COLUMNS}
    assert sorted((r.object_key, r.position, r.unique_id) for r in rows) == sorted(expected)
