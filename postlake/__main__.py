"""Command line for the jobs: batch, stream, archive, ingest, live, backfill and compact.

    python -m postlake batch   LAKE SNAPSHOT REJECTS [--lake-format objects|json]
    python -m postlake stream  SOURCE SINK LEDGER REJECTS CHECKPOINT [--topic T --servers S]
    python -m postlake archive SOURCE LAKE CHECKPOINT [--topic T --servers S]
    python -m postlake ingest  SUBMISSIONS MESSAGES REJECTS
    python -m postlake live    SUBMISSIONS MESSAGES REJECTS SINK LEDGER CHECKPOINT [--drain]
    python -m postlake backfill LAKE SINK LEDGER REJECTS RUN
    python -m postlake compact TABLE [TABLE ...]

With --database URL, the tables SNAPSHOT, SINK and LEDGER are tables of that JDBC database;
--database-options names a JSON file with its user, password and driver.

SOURCE is a folder of message envelope files, or ignored when --topic and --servers name a
Kafka topic. Streams run until stopped; --drain processes what is there and stops.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from postlake.sources.tables import Jdbc


def _source(args) -> tuple[str | dict, str]:
    if args.topic and args.servers:
        return {"kafka.bootstrap.servers": args.servers, "subscribe": args.topic}, "kafka"
    return args.source, args.format


def _table(args, name: str) -> str | Jdbc:
    """The table called `name`: a Parquet folder, or a table of the database if one is given."""
    if not args.database:
        return name
    options = {}
    if args.database_options:
        with open(args.database_options, encoding="utf-8") as file:
            options = json.load(file)
    return Jdbc(args.database, name, options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postlake", description="Post ingest, cleaning and loading jobs.")
    jobs = parser.add_subparsers(dest="job", required=True)

    batch = jobs.add_parser("batch", help="clean the lake and replace the snapshot table")
    batch.add_argument("lake")
    batch.add_argument("snapshot")
    batch.add_argument("rejects")
    batch.add_argument("--lake-format", choices=["objects", "json"], default="objects")

    for name, extra in (("stream", ["sink", "ledger", "rejects", "checkpoint"]), ("archive", ["lake", "checkpoint"])):
        p = jobs.add_parser(name, help=f"run the streaming {'load' if name == 'stream' else 'archiver'}")
        p.add_argument("source")
        for arg in extra:
            p.add_argument(arg)
        p.add_argument("--topic")
        p.add_argument("--servers")
        p.add_argument("--format", default="parquet", help="file format of envelope files")
        p.add_argument("--max-per-trigger", type=int, default=1000)
        p.add_argument("--drain", action="store_true", help="process what is available, then stop")
        if name == "stream":
            p.add_argument("--key-memory", choices=["table", "state"], default="table",
                           help="probe the table's keys each micro-batch, or remember loaded keys in streaming "
                                "state (for tables too large to scan per micro-batch)")

    ingest = jobs.add_parser("ingest", help="validate submissions and publish accepted messages")
    ingest.add_argument("submissions", help="table of submissions (request_id, received_at, content_type, body)")
    ingest.add_argument("messages")
    ingest.add_argument("rejects")

    live = jobs.add_parser("live", help="check, publish and load submissions as they arrive")
    for arg in ("submissions", "messages", "rejects", "sink", "ledger", "checkpoint"):
        live.add_argument(arg)
    live.add_argument("--drain", action="store_true", help="process what is available, then stop")

    compact = jobs.add_parser("compact", help="merge the small files of Parquet tables while no load runs")
    compact.add_argument("tables", nargs="+")

    backfill = jobs.add_parser("backfill", help="load lake records that the post table lacks")
    for arg in ("lake", "sink", "ledger", "rejects"):
        backfill.add_argument(arg)
    backfill.add_argument("run", help="name of this backfill; a repeated run adds only what is missing")

    for p in (batch, jobs.choices["stream"], live, backfill):
        p.add_argument("--database", help="JDBC URL of the database that holds the tables")
        p.add_argument("--database-options", help="JSON file with connection properties")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postlake-{args.job}").getOrCreate()

    if args.job == "batch":
        from postlake.plans.batch import run_batch

        run_batch(spark, args.lake, _table(args, args.snapshot), args.rejects, args.lake_format)
    elif args.job == "ingest":
        from postlake.plans.ingest import run_ingest

        run_ingest(spark.read.parquet(args.submissions), args.messages, args.rejects)
    elif args.job == "live":
        from postlake.streaming.ingest import start_live_ingest, submission_stream

        start_live_ingest(submission_stream(spark, args.submissions), args.messages, args.rejects, _table(args, args.sink),
                          _table(args, args.ledger), args.checkpoint, args.drain)
        if not args.drain:
            # All three are needed: when one fails, the job ends with its error.
            spark.streams.awaitAnyTermination()
    elif args.job == "compact":
        from postlake.sources.parts import merge_files

        for table in args.tables:
            merge_files(spark, table)
    elif args.job == "backfill":
        from postlake.plans.loads import backfill as run_backfill

        run_backfill(spark, spark.read.parquet(args.lake), _table(args, args.sink), _table(args, args.ledger),
                     args.rejects, args.run)
    else:
        from postlake.sources import message_stream
        from postlake.sources.messages import load_trigger
        from postlake.streaming.archive import start_archive
        from postlake.streaming.keyed import start_keyed_load
        from postlake.streaming.load import start_load

        source, fmt = _source(args)
        stream = message_stream(spark, source, fmt=fmt, max_per_trigger=args.max_per_trigger)
        trigger = {"availableNow": True} if args.drain else load_trigger(fmt)
        if args.job == "stream":
            load = start_keyed_load if args.key_memory == "state" else start_load
            query = load(stream, _table(args, args.sink), _table(args, args.ledger), args.rejects, args.checkpoint, trigger)
        else:
            query = start_archive(stream, args.lake, args.checkpoint, trigger)
        query.awaitTermination()


if __name__ == "__main__":
    main()
