"""The incremental snapshot against the full batch cleaning, on a small made-up lake."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from postlake.domain import LAKE_COLUMNS
from postlake.plans import refresh
from postlake.plans.cleaning import clean_batch
from postlake.plans.refresh import read_snapshot, refresh_snapshot
from postlake.sources import parts, read_lake_records, split_corrupt
from tests.compare import spark_rows


def line(number: int, **changes) -> str:
    return json.dumps({"index": number, "unique_id": f"post {number}", "title": None, "description": "text", "follower_count": "1k",
                       "tag_list": "a,b", "is_image_or_video": "image", "category": "art", "downloaded": 1} | changes)


def moment(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture
def lake(spark):
    rows = [
        ("a", moment(1, 0), line(1) + "\n" + line(2) + "\n{broken"),
        ("b", moment(1, 23), line(1)),                                          # the same record in two objects
        ("c", moment(3), line(1, downloaded=0) + "\n" + line(3, category="no such")),
        ("d", moment(4), line(4) + "\n" + line(4, follower_count="1000")),      # equal after cleaning only
        ("e", moment(9), line(2) + "\n\n" + line(5, unique_id=None)),
        ("f", moment(12), line(4) + "\nnull"),
        ("g", moment(12), ""),
    ]
    return spark.createDataFrame(rows, "object_key string, last_modified timestamp, body string").repartition(3)


def expected(lake, day: int):
    held = lake.filter(refresh._between(dt.date(2026, 3, day) - dt.timedelta(7), dt.date(2026, 3, day)))
    return spark_rows(clean_batch(split_corrupt(read_lake_records(held))[0].select(*LAKE_COLUMNS)))


@pytest.mark.parametrize("days", [(1, 3, 4, 9, 12), (4, 12), (12,), (1, 12, 25)])
def test_every_run_equals_a_full_snapshot(spark, lake, days):
    out = tempfile.mkdtemp(prefix="refresh-")
    for day in days:
        for _ in range(2):
            refresh_snapshot(lake, f"{out}/table", f"{out}/rejects", dt.date(2026, 3, day))
        assert spark_rows(read_snapshot(spark, f"{out}/table")) == expected(lake, day)
    lines = spark.read.parquet(f"{out}/rejects").select("object_key", "payload").collect()
    first = 12 - 7 if days[0] == 12 else 0
    assert sorted(map(tuple, lines)) == [("a", "{broken"), ("f", "null")][first > 0:]
    with pytest.raises(ValueError):
        refresh_snapshot(lake, f"{out}/table", f"{out}/rejects", dt.date(2026, 2, 1))


def test_a_stopped_run_can_be_repeated(spark, lake, monkeypatch):
    out = tempfile.mkdtemp(prefix="refresh-")
    refresh_snapshot(lake, f"{out}/table", f"{out}/rejects", dt.date(2026, 3, 4))

    def stopped(*_):
        raise RuntimeError("stopped")

    for step in ("_new_part", "_switch"):
        with monkeypatch.context() as patch:
            patch.setattr(parts, step, stopped)
            with pytest.raises(RuntimeError):
                refresh_snapshot(lake, f"{out}/table", f"{out}/rejects", dt.date(2026, 3, 12))
        assert spark_rows(read_snapshot(spark, f"{out}/table")) == expected(lake, 4)
    refresh_snapshot(lake, f"{out}/table", f"{out}/rejects", dt.date(2026, 3, 12))
    parts.merge_files(spark, f"{out}/table")
    refresh_snapshot(lake, f"{out}/table", f"{out}/rejects", dt.date(2026, 3, 12))
    assert spark_rows(read_snapshot(spark, f"{out}/table")) == expected(lake, 12)
    assert spark.read.parquet(f"{out}/rejects").count() == 2


def test_whole_lake_in_daily_runs(spark, sf0001):
    lake = spark.read.parquet(f"{sf0001}/post_lake.parquet")
    day = lake.select(refresh.day_of("last_modified").alias("day")).agg({"day": "max"}).first()[0]
    held = lake.filter(refresh._between(day - dt.timedelta(7), day))
    assert spark_rows(refresh.refresh_clean_snapshot(spark, sf0001)) == spark_rows(
        clean_batch(split_corrupt(read_lake_records(held))[0].select(*LAKE_COLUMNS)))
