"""The ingest job: validate submitted posts against the contract and publish the accepted ones.

A submission is JSON only when its content type is application/json or a +json type
(case and parameters ignored). Accepted records are published as ASCII JSON messages
with exactly the eleven contract fields; rejected ones go to a rejects output with the
names of the fields at fault (or 'body').
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import catalog
from postlake.domain import CONTRACT_FIELDS
from postlake.functions import hour_of
from postlake.functions.json import to_messages
from postlake.operators.contract import check_contract, is_json_content_type


def check_submissions(submissions: DataFrame) -> DataFrame:
    """Every submission with `accepted`, the coerced fields (when accepted) and `errors` (when not)."""
    checked = check_contract(submissions, "body", keep=("request_id", "received_at", "content_type"))
    json_type = is_json_content_type(F.col("content_type"))
    return (checked
            .withColumn("errors", F.when(~json_type, F.array(F.lit("body"))).otherwise(F.col("errors")))
            .withColumn("accepted", json_type & F.col("accepted")))


def publish(messages: DataFrame, sink: str | dict, fmt: str = "parquet", key: str | None = None) -> None:
    """Publish messages: to a Kafka topic (`fmt="kafka"`, `sink` holds the options) or a folder.

    `key` names a column sent as the message key; by default messages carry no key.
    """
    if fmt == "kafka":
        cols = [F.col("value").cast("binary").alias("value")]
        if key:
            cols.append(F.col(key).cast("binary").alias("key"))
        messages.select(*cols).write.format("kafka").options(**dict(sink)).save()
        return
    messages.write.mode("append").format(fmt).save(sink)


def run_ingest(submissions: DataFrame, sink: str | dict, rejects: str, fmt: str = "parquet") -> None:
    """Validate, publish accepted records as messages and write rejected submissions."""
    # Both outputs come from one parse.
    checked = check_submissions(submissions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(checked.filter("accepted").select("request_id", to_messages(CONTRACT_FIELDS).alias("value")), sink, fmt)
        (checked.filter(~F.col("accepted")).select("request_id", "payload", "errors")
         .write.mode("append").parquet(rejects))
    finally:
        checked.unpersist()


def ingest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job into a fresh folder; return the published messages."""
    out = catalog.run_folder(spark, "ingest_submissions")
    run_ingest(catalog.read(spark, root, "post_submissions"), f"{out}/messages", f"{out}/rejects")
    return spark.read.parquet(f"{out}/messages")


def submission_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects output of the ingest job."""
    out = catalog.run_folder(spark, "submission_rejects")
    checked = check_submissions(catalog.read(spark, root, "post_submissions"))
    checked.filter(~F.col("accepted")).select("request_id", "payload", "errors").write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected submissions per field at fault, and their share of all submissions."""
    submissions = catalog.read(spark, root, "post_submissions")
    total = submissions.count()
    reasons = (check_submissions(submissions).filter(~F.col("accepted")).select(F.explode("errors").alias("reason"))
               .groupBy("reason").agg(F.count(F.lit(1)).alias("submissions")))
    return reasons.select("reason", "submissions", (F.col("submissions") / F.lit(max(total, 1))).alias("share"))


def submission_acceptance_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of receipt: submissions, accepted, rejected and distinct accepted keys."""
    checked = check_submissions(catalog.read(spark, root, "post_submissions"))
    acc = F.col("accepted")
    return checked.groupBy(hour_of("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if(acc).alias("accepted"),
        F.count_if(~acc).alias("rejected"), F.count_distinct(F.when(acc, F.col("unique_id"))).alias("distinct_keys"))


def submission_duplicate_resends(spark: SparkSession, root: str) -> DataFrame:
    """Bodies submitted more than once, compared exactly, with their first and last request."""
    return (catalog.read(spark, root, "post_submissions").groupBy("body").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("request_id").alias("first_request_id"), F.max("request_id").alias("last_request_id"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
        .filter("submissions > 1"))


# ---- reference SQL (DuckDB) stating what the queries above return --------------------------

RESENT_SUBMISSIONS_SQL = """
SELECT body, count(*) AS submissions, min(request_id) AS first_request_id, max(request_id) AS last_request_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM post_submissions GROUP BY body HAVING count(*) > 1
"""
