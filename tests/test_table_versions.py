"""Merging files, replacing rows and reading by ranges on small made-up tables, with a stop at every step."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from postlake.domain import SINK_SCHEMA
from postlake.plans.loads import compact_table_files, merge_latest
from postlake.sources import append_table, overwrite_table, read_table
from postlake.sources import parts
from postlake.sources.parts import current_version, file_sizes, merge_files, part_paths, replace_rows, unused_parts
from postlake.sources.tables import balanced_starts
from tests.compare import spark_rows


class Stop(RuntimeError):
    pass


@pytest.fixture
def table(spark) -> str:
    """Thirty files of one row each, with equal rows and nulls."""
    folder = tempfile.mkdtemp(prefix="versions-") + "/posts"
    for start in (0, 10, 20):
        rows = [(k % 7 or None, f"text {k % 7}") for k in range(start, start + 10)]
        append_table(spark.createDataFrame(rows, "id long, text string").repartition(10), folder)
    return folder


def files(spark, table) -> int:
    return sum(count for count, _ in file_sizes(spark, table, current_version(spark, table)[1]).values())


def test_merged_files_hold_the_same_rows(spark, table):
    before, count = spark_rows(read_table(spark, table)), files(spark, table)
    assert merge_files(spark, table)
    assert spark_rows(read_table(spark, table)) == before and files(spark, table) <= 2 < count
    assert not merge_files(spark, table)
    for _ in range(3):
        append_table(spark.createDataFrame([(99, "new")], "id long, text string"), table)
    added = spark_rows(read_table(spark, table))
    assert sum(added.values()) == sum(before.values()) + 3
    assert merge_files(spark, table) and spark_rows(read_table(spark, table)) == added
    live = part_paths(table, current_version(spark, table)[1])
    assert unused_parts(spark, table) and not set(unused_parts(spark, table)) & set(live)


@pytest.mark.parametrize("step", ["_new_part", "_empty_part", "_switch"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stop_at_any_step_loses_and_repeats_nothing(spark, table, monkeypatch, step, after):
    before, work = spark_rows(read_table(spark, table)), getattr(parts, step)

    def stopped(*args):
        if after:
            work(*args)
        raise Stop(step)

    for job in (lambda: merge_files(spark, table),
                lambda: replace_rows(read_table(spark, table).filter("id = 1"), table)):
        with monkeypatch.context() as patched, pytest.raises(Stop):
            patched.setattr(parts, step, stopped)
            job()
        now = spark_rows(read_table(spark, table))
        switched = after and step == "_switch"
        assert now == before or (switched and set(now) == {(1, "text 1")})
    merge_files(spark, table)
    assert spark_rows(read_table(spark, table)) == now


def test_rows_appended_during_a_merge_are_kept(spark, table, monkeypatch):
    work = parts._new_part

    def append_meanwhile(df, folder):
        made = work(df, folder)
        append_table(spark.createDataFrame([(5, "late")], "id long, text string"), table)
        return made

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="changed"):
        patched.setattr(parts, "_new_part", append_meanwhile)
        merge_files(spark, table)
    assert read_table(spark, table).filter("text = 'late'").count() >= 1


def test_overwriting_a_table_with_versions_adds_a_version(spark, table):
    replace_rows(read_table(spark, table).filter("id = 2"), table)
    overwrite_table(read_table(spark, table).limit(1), table)
    assert [tuple(r) for r in read_table(spark, table).collect()] == [(2, "text 2")]
    assert current_version(spark, table)[0] == 2


def test_missing_tables_stay_missing(spark):
    with pytest.raises(AnalysisException):
        read_table(spark, tempfile.mkdtemp(prefix="versions-") + "/none").count()


def test_compaction_changes_no_row(spark, odd):
    assert spark_rows(compact_table_files(spark, odd)) == spark_rows(spark.read.parquet(f"{odd}/post_sink.parquet"))


def test_ranges_follow_the_rows_of_a_skewed_column(spark):
    ids = [(k,) for k in range(1_000)] + [(10**9 + 5 * k,) for k in range(50)] + [(None,), (-3,)]
    df = spark.createDataFrame(ids, "id long")
    starts = balanced_starts(df, "id", 8)
    sizes = [df.filter(f"id >= {low} and id < {high}").count() for low, high in zip(starts, [*starts[1:], 2**62])]
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
    folder = tempfile.mkdtemp(prefix="ranges-") + "/ids"
    df.write.parquet(folder)
    for ranges in (1, 2, 8, 40):
        assert spark_rows(read_table(spark, folder, partition_column="id", num_partitions=ranges)) == spark_rows(df)


def test_merge_takes_the_smallest_of_tied_rows(spark):
    def row(key, batch_id, **values):
        return tuple(({"unique_id": key, "batch_id": batch_id} | values).get(field.name) for field in SINK_SCHEMA)

    table = spark.createDataFrame([row("a", 5, title="x", image_src="i"), row("a", 5, title="x"), row("a", 4, title="w"),
                                   row("b", 1, category=["art"]), row(None, 9)], SINK_SCHEMA)
    nothing = table.limit(0).selectExpr("*", "timestamp'2026-06-01' as timestamp", "0 as partition", "0L as offset")
    assert sorted(map(tuple, merge_latest(table, nothing, 10).collect())) == [row("a", 5, title="x"), row("b", 1, category=["art"])]
