"""The command line runs each job against the current Spark session."""

from __future__ import annotations

import tempfile

from postlake.__main__ import main
from tests.streams import add_file, envelopes, post


def test_batch_stream_archive_and_ingest(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cli-")
    main(["batch", f"{sf0001}/post_lake.parquet", f"{root}/snapshot", f"{root}/rejects"])
    assert spark.read.parquet(f"{root}/snapshot").count() > 0
    add_file(spark, f"{root}/inbox", envelopes([post("a"), post("b"), post("a", 2)], 0))
    for memory in ("table", "state"):
        main(["stream", f"{root}/inbox", f"{root}/sink-{memory}", f"{root}/ledger-{memory}", f"{root}/srej-{memory}",
              f"{root}/ck-{memory}", "--drain", "--key-memory", memory])
        rows = spark.read.parquet(f"{root}/sink-{memory}").collect()
        assert sorted((r.unique_id, r.title, r.batch_id) for r in rows) == [("a", "Ink study v1", 1),
                                                                            ("b", "Ink study v1", 1)]
    main(["archive", f"{root}/inbox", f"{root}/lake", f"{root}/ck-archive", "--drain"])
    assert spark.read.json(f"{root}/lake").count() == 3
    main(["ingest", f"{sf0001}/post_submissions.parquet", f"{root}/messages", f"{root}/irej"])
    total = spark.read.parquet(f"{sf0001}/post_submissions.parquet").count()
    assert spark.read.parquet(f"{root}/messages").count() + spark.read.parquet(f"{root}/irej").count() == total


def test_a_repeated_backfill_adds_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cli-")
    counts = []
    for _ in range(2):
        main(["backfill", f"{sf0001}/post_lake.parquet", f"{root}/sink", f"{root}/ledger", f"{root}/rejects", "june"])
        counts.append((spark.read.parquet(f"{root}/sink").count(), spark.read.parquet(f"{root}/ledger").count()))
    assert counts[0] == counts[1] and counts[0][0] > 0 and counts[0][1] == 1
