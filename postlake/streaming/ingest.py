"""The live path: submissions are checked as they arrive, published once, and loaded into the post table.

Three restartable queries share the work:

* publish: accepted submissions become messages in the log,
* reject: all others go to the rejects output with the fields at fault,
* load: the messages go into the incremental table like those of any other log.

The first two write through Spark's file sink, which lists the files of every finished micro-batch.
Readers of the log use that list, so a micro-batch that is repeated after a stop is still published once. A
message takes its offset from the request and its time from when that was received, so it is the
same whenever and with whichever others it is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.domain import CONTRACT_FIELDS, ENVELOPE_SCHEMA
from postlake.functions.json import to_messages
from postlake.plans.ingest import check_submissions
from postlake.sources import message_stream
from postlake.streaming.load import start_load

SUBMISSION_SCHEMA = "request_id long, received_at timestamp, content_type string, body string"
TOPIC = "post-events"


def submission_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Submissions that arrive as Parquet files in a folder, at most `max_files` of them per micro-batch."""
    reader = spark.readStream.schema(SUBMISSION_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def published_messages(submissions: DataFrame) -> DataFrame:
    """The accepted submissions as message envelopes, in one log partition; request_id is the offset."""
    made = {"value": to_messages(CONTRACT_FIELDS).cast("binary"), "topic": F.lit(TOPIC), "partition": F.lit(0),
            "offset": F.col("request_id"), "timestamp": F.col("received_at"), "timestampType": F.lit(0)}
    return check_submissions(submissions).filter("accepted").select(
        *[made.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in ENVELOPE_SCHEMA])


def rejected_submissions(submissions: DataFrame) -> DataFrame:
    """request_id, payload and errors of the submissions that break the contract."""
    return check_submissions(submissions).filter("not accepted").select("request_id", "payload", "errors")


def start_publishing(submissions: DataFrame, messages: str, rejects: str, checkpoint: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the queries that publish accepted submissions into the folder `messages` and write the others to `rejects`."""
    outputs = (("publish", published_messages(submissions), messages), ("reject", rejected_submissions(submissions), rejects))
    return [rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(**(trigger or {"processingTime": "1 second"})).start() for name, rows, path in outputs]


def start_live_ingest(submissions: DataFrame, messages: str, rejects: str, sink: str, ledger: str, checkpoint: str,
                      drain: bool = False, **hooks) -> list[StreamingQuery]:
    """Start all three queries. Start them again on the same folders after a stop, and they go on where they were.

    With `drain` they process what has arrived, one after the other, and stop. `hooks` go to the load.
    """
    trigger = {"availableNow": True} if drain else None
    queries = start_publishing(submissions, messages, f"{rejects}/submissions", checkpoint, trigger)
    if drain:
        for query in queries:
            query.awaitTermination()
    log = message_stream(submissions.sparkSession, messages, fmt="parquet", max_per_trigger=None)
    load = start_load(log, sink, ledger, f"{rejects}/messages", f"{checkpoint}/load", trigger, **hooks)
    if drain:
        load.awaitTermination()
    return [*queries, load]
