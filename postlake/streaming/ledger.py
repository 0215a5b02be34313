"""The batch ledger: durable micro-batch numbers.

Each (query id, epoch) gets one batch number, one more than the largest number handed
out so far; a replayed epoch gets its earlier number back. Gaps are never filled and
repeated ledger rows change nothing. The ledger is an append-only table, so granting a
number is one scan of it and, for a new pair, one appended row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.domain import LEDGER_SCHEMA
from postlake.sources.tables import Jdbc, append_table, literal_row, read_or_empty


def read_ledger(spark: SparkSession, ledger: str | Jdbc) -> DataFrame:
    """The ledger table (a Parquet folder or a JDBC table), or an empty one when it does not exist yet.

    Each lookup reads the whole ledger, which has one row per micro-batch; a Parquet ledger also
    gains one small file per micro-batch.
    """
    return read_or_empty(spark, ledger, LEDGER_SCHEMA)


def current_batch_number(ledger: DataFrame) -> DataFrame:
    """One row: the largest batch number in the ledger, 0 when it is empty."""
    return ledger.agg(F.coalesce(F.max("batch_id"), F.lit(0)).cast("bigint").alias("batch_id"))


def grant_numbers(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Batch numbers for requests (request, query_id, epoch_id), granted in request order.

    A pair already in the ledger, or requested earlier, keeps its number; every other
    pair gets the next number after the ledger's largest. The new ledger rows are the
    returned rows whose pair was not in the ledger.
    """
    known = ledger.groupBy("query_id", "epoch_id").agg(F.min("batch_id").alias("_known"))
    top = current_batch_number(ledger).first()["batch_id"]
    asked = requests.join(known, ["query_id", "epoch_id"], "left")
    fresh = (asked.filter(F.col("_known").isNull()).groupBy("query_id", "epoch_id")
             .agg(F.min("request").alias("_first")))
    # The window spans only the new pairs of this request list.
    numbered = fresh.select("query_id", "epoch_id",
                            (F.lit(top) + F.row_number().over(Window.orderBy("_first"))).alias("_new"))
    out = asked.join(numbered, ["query_id", "epoch_id"], "left")
    return out.select("request", "query_id", "epoch_id",
                      F.coalesce("_known", "_new").cast("bigint").alias("batch_id"),
                      F.col("_known").isNull().alias("granted"))


def batch_number(spark: SparkSession, ledger: str | Jdbc, query_id: str, epoch_id: int) -> int:
    """The batch number of (query_id, epoch_id): reused when present, else allocated and recorded."""
    table = read_ledger(spark, ledger)
    match = (F.col("query_id") == query_id) & (F.col("epoch_id") == epoch_id)
    row = table.agg(F.min(F.when(match, F.col("batch_id"))).alias("known"),
                    F.coalesce(F.max("batch_id"), F.lit(0)).alias("top")).first()
    if row["known"] is not None:
        return int(row["known"])
    number = int(row["top"]) + 1
    entry = literal_row(spark, query_id=query_id, epoch_id=int(epoch_id), batch_id=number)
    append_table(entry.select(F.col("query_id").cast("string"), F.col("epoch_id").cast("bigint"),
                              F.col("batch_id").cast("bigint")), ledger)
    return number


def assign_numbers(spark: SparkSession, ledger: str, requests: DataFrame) -> DataFrame:
    """Grant numbers to requests (request, query_id, epoch_id) and append the new pairs to the ledger.

    Returns request, query_id, epoch_id and batch_id for every request, looked up in the
    ledger after the append, so the result is exactly what the ledger records.
    """
    granted = grant_numbers(read_ledger(spark, ledger), requests)
    fresh = (granted.filter("granted").groupBy("query_id", "epoch_id")
             .agg(F.min("batch_id").alias("batch_id")))
    append_table(fresh, ledger)
    recorded = grant_numbers(read_ledger(spark, ledger), requests)
    return recorded.select(F.col("request").cast("int"), "query_id", "epoch_id", "batch_id")
