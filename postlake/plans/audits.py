"""Audits of the incremental post table and its batch ledger, and reconciliation with the snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import catalog
from postlake.domain import CORRUPT
from postlake.functions import allowed_or_null, outlier, split_list, suggestions
from postlake.plans.batch import snapshot
from postlake.plans.ingest import check_submissions
from postlake.plans.messages import stream_clean_rows
from postlake.sources.lake import read_lake_records
from postlake.sources.messages import with_payload


def sink_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the incremental table that break its one-row-per-post rule (repeated or NULL)."""
    sink = catalog.read(spark, root, "post_sink")
    row = F.struct(*[F.col(c) for c in sink.columns])
    groups = sink.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"),
        F.count_distinct("batch_id").alias("batches"), F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"))
    return groups.filter((F.col("rows") > 1) | F.col("unique_id").isNull())


def _missing_in_ranges(groups: DataFrame, key: list[str], top: str, present: DataFrame, value: str,
                       start: int, block: int = 10_000) -> DataFrame:
    """Values start..top of each group that `present` lacks.

    Each group's range is cut into blocks of `block` values, so no single row or task
    expands a whole range; the blocks are spread over tasks before they are expanded.
    """
    blocks = groups.select(*key, top, F.explode(F.sequence(F.lit(0), F.floor((F.col(top) - start) / block)))
                           .alias("_b"))
    blocks = blocks.repartition(*key, "_b")
    lo = F.lit(start) + F.col("_b") * block
    hi = F.least(F.col(top), lo + block - 1)
    wanted = blocks.select(*key, F.explode(F.sequence(lo, hi)).alias(value))
    return wanted.join(present.select(*key, value).distinct(), [*key, value], "left_anti")


def ledger_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Defects of the batch ledger: repeated rows, missing numbers, reused numbers, missing epochs."""
    ledger = catalog.read(spark, root, "load_ledger")
    dup = (ledger.groupBy("query_id", "epoch_id", "batch_id").agg(F.count(F.lit(1)).alias("occurrences"))
           .filter(F.col("occurrences") > 1)
           .select(F.lit("duplicate_row").alias("kind"), "query_id", "epoch_id", "batch_id", "occurrences"))
    top = ledger.agg(F.max("batch_id").alias("_top")).filter(F.col("_top") >= 1)
    missing_batch = (_missing_in_ranges(top.withColumn("_all", F.lit(0)), ["_all"], "_top",
                                        ledger.withColumn("_all", F.lit(0)), "batch_id", 1)
                     .select(F.lit("missing_batch").alias("kind"), F.lit(None).cast("string").alias("query_id"),
                             F.lit(None).cast("bigint").alias("epoch_id"), "batch_id",
                             F.lit(0).cast("bigint").alias("occurrences")))
    reused = (ledger.groupBy("batch_id").agg(F.count_distinct("query_id", "epoch_id").alias("occurrences"))
              .filter(F.col("occurrences") > 1)
              .select(F.lit("reused_batch").alias("kind"), F.lit(None).cast("string").alias("query_id"),
                      F.lit(None).cast("bigint").alias("epoch_id"), "batch_id", "occurrences"))
    tops = ledger.groupBy("query_id").agg(F.max("epoch_id").alias("_top"))
    missing_epoch = (_missing_in_ranges(tops, ["query_id"], "_top", ledger, "epoch_id", 0)
                     .select(F.lit("missing_epoch").alias("kind"), "query_id", "epoch_id",
                             F.lit(None).cast("bigint").alias("batch_id"), F.lit(0).cast("bigint").alias("occurrences")))
    return dup.unionByName(missing_batch).unionByName(reused).unionByName(missing_epoch)


def sink_rows_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys and NULL keys per batch number of the table, beside the ledger entry that allocated it."""
    sink = catalog.read(spark, root, "post_sink")
    ledger = catalog.read(spark, root, "load_ledger")
    loaded = sink.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("keys"),
        F.count_if(F.col("unique_id").isNull()).alias("null_keys"))
    entry = F.min(F.struct("query_id", "epoch_id"))
    allocated = ledger.groupBy("batch_id").agg(entry["query_id"].alias("query_id"), entry["epoch_id"].alias("epoch_id"))
    joined = loaded.join(allocated, "batch_id", "full_outer")
    return joined.select("batch_id", F.coalesce("rows", F.lit(0)).alias("rows"),
                         F.coalesce("keys", F.lit(0)).alias("keys"),
                         F.coalesce("null_keys", F.lit(0)).alias("null_keys"), "query_id", "epoch_id")


def lake_sink_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by only one of the cleaned snapshot and the incremental table."""
    lake = snapshot(spark, root).select("unique_id").filter(F.col("unique_id").isNotNull()).distinct()
    sink = catalog.read(spark, root, "post_sink").select("unique_id").filter(F.col("unique_id").isNotNull()).distinct()
    both = lake.withColumn("_l", F.lit(True)).join(sink.withColumn("_s", F.lit(True)), "unique_id", "full_outer")
    return (both.filter(F.col("_l").isNull() | F.col("_s").isNull())
            .select("unique_id", F.when(F.col("_l").isNotNull(), F.lit("lake_only")).otherwise(F.lit("sink_only"))
                    .alias("side")))


def lake_to_sink_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the lake: its posts, and how many the incremental table holds, lacks, or has under another category."""
    records = read_lake_records(catalog.read(spark, root, "post_lake"), keep=("last_modified",))
    day = F.date_from_unix_date(F.floor(F.unix_micros("last_modified") / 86_400_000_000).cast("int"))
    seen = (records.filter(F.col(CORRUPT).isNull() & F.col("unique_id").isNotNull())
            .select(day.alias("day"), "unique_id", split_list(allowed_or_null("category")).alias("category")).distinct())
    stored = (catalog.read(spark, root, "post_sink").filter("unique_id is not null")
              .select("unique_id", F.col("category").alias("stored_category"), F.lit(True).alias("stored")).distinct())
    same = F.col("stored").isNotNull() & F.col("category").eqNullSafe(F.col("stored_category"))
    posts = (seen.join(stored, "unique_id", "left").groupBy("day", "unique_id")
             .agg(F.bool_or(F.col("stored").isNotNull()).alias("stored"), F.bool_or(same).alias("same")))
    return posts.groupBy("day").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if("same").alias("loaded"), F.count_if(~F.col("stored")).alias("not_loaded"),
        F.count_if(F.col("stored") & ~F.col("same")).alias("other_category"))


def post_stage_trace(spark: SparkSession, root: str) -> DataFrame:
    """How often each post occurs in the upstream table, accepted submissions, messages, lake and incremental table."""
    log = catalog.read(spark, root, "post_messages").select("topic", "partition", "offset", "value")
    stages = {
        "source": catalog.read(spark, root, "post_source"),
        "accepted": check_submissions(catalog.read(spark, root, "post_submissions")).filter("accepted"),
        # A message that was exported twice counts once.
        "messages": with_payload(log, keep_value=False).select("topic", "partition", "offset", "unique_id").distinct(),
        "lake": read_lake_records(catalog.read(spark, root, "post_lake")),
        "loaded": catalog.read(spark, root, "post_sink"),
    }
    # Corrupt records have no key, so they drop out here.
    found = [df.filter("unique_id is not null").select("unique_id", F.lit(stage).alias("stage"))
             for stage, df in stages.items()]
    return (reduce(DataFrame.union, found).groupBy("unique_id")
            .agg(*[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages]))


def suggest_allowed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each category text that the message log or the lake has and the rules reject, with allowed categories
    that were probably meant and the number of posts that carry it."""
    records = read_lake_records(catalog.read(spark, root, "post_lake")).filter(F.col(CORRUPT).isNull())
    texts = (stream_clean_rows(spark, root).select(F.col("category_outlier").alias("category_text"), "unique_id")
             .union(records.select(outlier("category"), "unique_id")).filter("category_text is not null"))
    return (texts.groupBy("category_text").agg(F.count_distinct("unique_id").alias("posts"))
            .withColumn("suggestions", suggestions("category_text")))


# ---- reference SQL (DuckDB) stating what the queries above return --------------------------

SINK_KEY_DEFECTS_SQL = """
SELECT unique_id, count(*) AS "rows", count(DISTINCT post_sink) AS distinct_rows,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM post_sink GROUP BY unique_id
HAVING count(*) > 1 OR unique_id IS NULL
"""

SINK_ROWS_PER_BATCH_SQL = """
WITH loaded AS (SELECT batch_id, count(*) AS "rows", count(DISTINCT unique_id) AS keys,
                       count(*) FILTER (WHERE unique_id IS NULL) AS null_keys
                FROM post_sink GROUP BY batch_id),
allocated AS (SELECT batch_id, min(query_id) AS query_id, min(epoch_id) AS epoch_id
              FROM load_ledger GROUP BY batch_id)
SELECT coalesce(l.batch_id, a.batch_id) AS batch_id, coalesce(l."rows", 0) AS "rows",
       coalesce(l.keys, 0) AS keys, coalesce(l.null_keys, 0) AS null_keys, a.query_id, a.epoch_id
FROM loaded l FULL OUTER JOIN allocated a ON l.batch_id = a.batch_id
"""

LEDGER_DEFECTS_SQL = """
WITH dup AS (
  SELECT 'duplicate_row' AS kind, query_id, epoch_id, batch_id, count(*) AS occurrences
  FROM load_ledger GROUP BY ALL HAVING count(*) > 1),
missing_batch AS (
  SELECT 'missing_batch' AS kind, NULL::VARCHAR AS query_id, NULL::BIGINT AS epoch_id, b AS batch_id,
         0::BIGINT AS occurrences
  FROM (SELECT unnest(generate_series(1, (SELECT max(batch_id) FROM load_ledger))) AS b)
  WHERE b NOT IN (SELECT batch_id FROM load_ledger)),
reused AS (
  SELECT 'reused_batch' AS kind, NULL::VARCHAR, NULL::BIGINT, batch_id,
         count(DISTINCT (query_id, epoch_id)) AS occurrences
  FROM load_ledger GROUP BY batch_id HAVING count(DISTINCT (query_id, epoch_id)) > 1),
epochs AS (SELECT query_id, unnest(generate_series(0, max(epoch_id))) AS e FROM load_ledger GROUP BY query_id),
missing_epoch AS (
  SELECT 'missing_epoch' AS kind, query_id, e AS epoch_id, NULL::BIGINT AS batch_id, 0::BIGINT AS occurrences
  FROM epochs WHERE (query_id, e) NOT IN (SELECT (query_id, epoch_id) FROM load_ledger))
SELECT * FROM dup UNION ALL SELECT * FROM missing_batch UNION ALL SELECT * FROM reused
UNION ALL SELECT * FROM missing_epoch
"""
