"""The lake read as files and as a table of objects, and the archive feeding the batch job."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from postlake.domain import CORRUPT, LAKE_COLUMNS
from postlake.plans.batch import run_batch
from postlake.sources import read_lake_files, read_lake_records
from postlake.streaming.archive import read_archive, run_archive
from tests.compare import normalize, spark_rows
from tests.streams import add_file, envelopes, post


def _without_key(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.select(*LAKE_COLUMNS, CORRUPT).collect())


def test_file_lake_reads_like_object_table(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/post_lake.parquet")
    folder = tempfile.mkdtemp(prefix="lake-files-")
    objects.select("body").write.mode("overwrite").text(f"{folder}/lake")
    from_files = read_lake_files(spark, f"{folder}/lake")
    assert _without_key(from_files) == _without_key(read_lake_records(objects))
    assert from_files.filter(F.col("object_key").isNull()).count() == 0


def test_archive_feeds_the_batch_job_unchanged(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    pretty = '{\n  "category": "art", "index": 2, "unique_id": "p",\n  "title": "Café ☕"\n}'
    add_file(spark, f"{root}/inbox", envelopes([post("a"), post("b", title="Über 😀"), pretty, b"", post("a")], 0))
    run_archive(spark, f"{root}/inbox", f"{root}/lake", f"{root}/ck", fmt="parquet",
                trigger={"availableNow": True}).awaitTermination()
    add_file(spark, f"{root}/inbox", envelopes([post("c")], 10))
    run_archive(spark, f"{root}/inbox", f"{root}/lake", f"{root}/ck", fmt="parquet",
                trigger={"availableNow": True}).awaitTermination()
    archived = read_archive(spark, f"{root}/lake")
    assert archived.count() == 5
    assert archived.filter(F.col("body") == pretty).count() == 1
    archived.write.parquet(f"{root}/objects")
    run_batch(spark, f"{root}/objects", f"{root}/snapshot", f"{root}/rejects")
    snap = spark_rows(spark.read.parquet(f"{root}/snapshot").select("unique_id", "title"))
    assert snap == Counter({("a", "Ink study v1"): 1, ("b", "Über 😀"): 1, ("c", "Ink study v1"): 1})
    # The pretty-printed record spans four lines, each of them corrupt on its own.
    assert spark.read.parquet(f"{root}/rejects").count() == 4


def test_a_line_with_an_array_of_records_is_corrupt_in_files_too(spark, tmp_path):
    # Made-up records.
    (tmp_path / "a.json").write_text('[{"index": 1}, {"index": 2}]\n{"index": 3}\n')
    rows = read_lake_files(spark, str(tmp_path)).collect()
    assert sorted((r["index"] or 0, r["_corrupt_record"]) for r in rows) == [(0, '[{"index": 1}, {"index": 2}]'), (3, None)]
