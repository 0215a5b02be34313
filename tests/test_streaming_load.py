"""The streaming load across micro-batches, restarts and failures, on small made-up messages."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from postlake.sources import message_stream
from postlake.streaming.ledger import read_ledger
from postlake.streaming.keyed import start_keyed_load
from postlake.streaming.load import read_sink, start_load
from tests.streams import add_file, envelopes, post

DRAIN = {"availableNow": True}


class Stop(RuntimeError):
    pass


LOADERS = {"probe": start_load, "state": start_keyed_load}


@pytest.fixture(params=sorted(LOADERS))
def loader(request):
    return LOADERS[request.param]


def _run(spark, paths, checkpoint, loader=start_load, **hooks):
    inbox, sink, ledger, rejects = paths
    stream = message_stream(spark, inbox, fmt="parquet", max_per_trigger=1)
    q = loader(stream, sink, ledger, rejects, checkpoint, DRAIN, **hooks)
    q.awaitTermination()


def _loaded(spark, sink):
    return sorted((r.unique_id, r.title, r.batch_id) for r in read_sink(spark, sink).collect())


def test_scenarios_from_empty_tables(spark, loader):
    root = tempfile.mkdtemp(prefix="stream-load-")
    inbox, sink, ledger, rejects = (f"{root}/{n}" for n in ("inbox", "sink", "ledger", "rejects"))
    paths = (inbox, sink, ledger, rejects)
    ck = f"{root}/ck"

    # First batch: a1 and a2 share a key, the earlier one wins.
    add_file(spark, inbox, envelopes([post("a", 1), post("a", 2), post("b", 1)], 0))
    _run(spark, paths, ck, loader)
    assert _loaded(spark, sink) == [("a", "Ink study v1", 1), ("b", "Ink study v1", 1)]

    # A key already loaded is never loaded again.
    add_file(spark, inbox, envelopes([post("b", 2), post("c", 1)], 10))
    _run(spark, paths, ck, loader)
    assert ("c", "Ink study v1", 2) in _loaded(spark, sink)
    assert len(_loaded(spark, sink)) == 3

    # Nothing new: the number is still used up; the NULL key goes to rejects.
    add_file(spark, inbox, envelopes([post("a", 3), post(None)], 20))
    _run(spark, paths, ck, loader)
    assert len(_loaded(spark, sink)) == 3
    assert read_ledger(spark, ledger).agg(F.max("batch_id")).first()[0] == 3
    assert spark.read.parquet(rejects).count() == 1

    # Restart with nothing new allocates no number.
    _run(spark, paths, ck, loader)
    assert read_ledger(spark, ledger).count() == 3

    # Failure after the ledger write: the replay reuses number 4 and loads d once.
    add_file(spark, inbox, envelopes([post("d", 1)], 30))

    def fail_after_numbering(epoch, number):
        raise Stop(number)

    with pytest.raises(StreamingQueryException):
        _run(spark, paths, ck, loader, after_numbering=fail_after_numbering)
    _run(spark, paths, ck, loader)
    assert ("d", "Ink study v1", 4) in _loaded(spark, sink)

    # Failure after the append: the replay reuses number 5 and appends nothing twice.
    add_file(spark, inbox, envelopes([post("e", 1)], 40))

    def fail_after_append(epoch, number):
        raise Stop(number)

    with pytest.raises(StreamingQueryException):
        _run(spark, paths, ck, loader, after_append=fail_after_append)
    _run(spark, paths, ck, loader)
    rows = _loaded(spark, sink)
    assert [r for r in rows if r[0] == "e"] == [("e", "Ink study v1", 5)]
    assert len(rows) == 5
    ledger_rows = read_ledger(spark, ledger).collect()
    assert sorted(r.batch_id for r in ledger_rows) == [1, 2, 3, 4, 5]
    assert len({(r.query_id, r.epoch_id) for r in ledger_rows}) == 5

    # A fresh checkpoint replays everything: nothing is inserted, numbering continues from 6.
    _run(spark, paths, f"{root}/ck2", loader)
    assert len(_loaded(spark, sink)) == 5
    numbers = sorted(r.batch_id for r in read_ledger(spark, ledger).collect())
    assert numbers[:5] == [1, 2, 3, 4, 5] and numbers[5] == 6 and numbers == list(range(1, len(numbers) + 1))


def test_corrupt_payloads_and_copies(spark, loader):
    root = tempfile.mkdtemp(prefix="stream-load-")
    inbox, sink, ledger, rejects = (f"{root}/{n}" for n in ("inbox", "sink", "ledger", "rejects"))
    # Made-up dirt: truncated JSON, invalid UTF-8, an array, an index given as text, an empty key.
    bad = ['{"category": "art"', b"\xff\xfe{}", "[1, 2]", post("s", index="7"), None]
    add_file(spark, inbox, envelopes([*bad, post(""), post("k"), post("k")], 0))
    _run(spark, (inbox, sink, ledger, rejects), f"{root}/ck", loader)
    assert sorted(r.unique_id for r in read_sink(spark, sink).collect()) == ["", "k"]
    reasons = sorted(r.errors[0] for r in spark.read.parquet(rejects).collect())
    assert reasons == ["index_not_int32", "invalid_utf8", "malformed_json", "malformed_json", "malformed_json"]
