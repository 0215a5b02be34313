"""Batch loads into the incremental post table: insert-if-absent, lake backfill and merge.

All three keep the table's rules: keys compare exactly, NULL keys are rejected, and an
insert never touches existing rows. The merge is the one job that updates rows: it
writes a new keyed copy of the table in which each post holds its latest version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlake import catalog
from postlake.domain import ARRIVAL_ORDER, CORRUPT, LAKE_SCHEMA, POST_COLUMNS, SINK_COLUMNS
from postlake.functions import allowed_or_null, outlier, parse_count, split_list
from postlake.operators import exclude_known, first_by_key, last_by_key, split_null_keys
from postlake.plans.cleaning import clean_stream
from postlake.plans.messages import stream_clean_rows
from postlake.sources import lake_lines, overwrite_table
from postlake.sources.lake import parse_lake_lines
from postlake.sources.parts import merge_files, replace_rows
from postlake.sources.tables import Jdbc
from postlake.streaming.ledger import batch_number, current_batch_number
from postlake.streaming.load import insert_new, read_sink


def _working_copies(spark: SparkSession, root: str, out: str) -> None:
    overwrite_table(catalog.read(spark, root, "post_sink").select(*SINK_COLUMNS), f"{out}/sink")
    overwrite_table(catalog.read(spark, root, "load_ledger"), f"{out}/ledger")


def insert_posts(spark: SparkSession, cleaned: DataFrame, sink: str | Jdbc, rejects: str, batch_id: int) -> None:
    """Append each new post of `cleaned` to the table at `sink`, stamped with `batch_id`.

    Rows without a key go to the batch's own folder under `rejects`. A repeated call adds nothing.
    """
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, null_keyed = split_null_keys(cleaned, ["unique_id"])
        (null_keyed.withColumn("errors", F.array(F.lit("missing_unique_id")))
         .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}"))
        insert_new(spark, cleaned, sink, batch_id)
    finally:
        cleaned.unpersist()


def insert_if_absent(spark: SparkSession, root: str, batch_id: int = 401) -> DataFrame:
    """Append each new post of the cleaned log once, stamped with `batch_id`, to a copy of the post table."""
    out = catalog.run_folder(spark, "insert_if_absent")
    _working_copies(spark, root, out)
    insert_posts(spark, stream_clean_rows(spark, root), f"{out}/sink", f"{out}/rejects", batch_id)
    return read_sink(spark, f"{out}/sink").filter(F.col("batch_id") == batch_id)


# Lake records as the stream table sees them: the lake fields plus the producer's poster name.
_BACKFILL_SCHEMA = StructType(LAKE_SCHEMA.fields + [StructField("poster_name", StringType(), True),
                                                    StructField(CORRUPT, StringType(), True)])


def lake_posts(objects: DataFrame) -> DataFrame:
    """Non-corrupt lake lines with poster_name (when present) and their place in the lake.

    The columns object_key, last_modified and line_no order the records: earliest object,
    then smallest key, then earliest line.
    """
    lines = lake_lines(objects, keep=("object_key", "last_modified"))
    parsed = parse_lake_lines(lines, schema=_BACKFILL_SCHEMA, keep_line=False)
    return parsed.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)


def backfill(spark: SparkSession, objects: DataFrame, sink: str | Jdbc, ledger: str | Jdbc, rejects: str, run: str) -> int:
    """Load lake records into the table at `sink` under the stream rules, new keys only; returns the batch number.

    `run` names the backfill in the ledger: a repeated run keeps its number and adds only what is missing.
    """
    posts = lake_posts(objects)
    shaped = posts.select(F.col("last_modified").alias("timestamp"), F.col("object_key").alias("partition"),
                          F.col("line_no").alias("offset"), *[c for c in posts.columns
                                                              if c not in ("object_key", "last_modified", "line_no")])
    number = batch_number(spark, ledger, f"lake-backfill:{run}", 0)
    insert_posts(spark, clean_stream(shaped.withColumn(CORRUPT, F.lit(None).cast("string"))), sink, rejects, number)
    return number


def backfill_sink_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """Backfill a copy of the post table from the lake; the rows that it added."""
    out = catalog.run_folder(spark, "backfill_sink_from_lake")
    _working_copies(spark, root, out)
    number = backfill(spark, catalog.read(spark, root, "post_lake"), f"{out}/sink", f"{out}/ledger", f"{out}/rejects", out)
    return read_sink(spark, f"{out}/sink").filter(F.col("batch_id") == number)


def merge_latest(table: DataFrame, candidates: DataFrame, batch_id: int) -> DataFrame:
    """A keyed copy of `table` in which every candidate key holds its latest candidate version.

    Standing rows: per non-NULL key the row of the highest batch_id, and of several with that
    number the smallest, compared column by column with NULL first. Candidates: per non-NULL key
    the latest by (timestamp, partition, offset), stamped with `batch_id`. Keys without a
    candidate keep their standing row.
    """
    keyed = table.filter(F.col("unique_id").isNotNull()).withColumn("age", -F.col("batch_id"))
    standing = first_by_key(keyed, ["unique_id"], ["age", *SINK_COLUMNS])
    latest = last_by_key(candidates.filter(F.col("unique_id").isNotNull()), ["unique_id"], ARRIVAL_ORDER)
    updates = latest.select(*POST_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    kept = exclude_known(standing.select(*SINK_COLUMNS), updates, ["unique_id"])
    return kept.unionByName(updates)


def merge_latest_post_versions(spark: SparkSession, root: str, batch_id: int = 401) -> DataFrame:
    """Upsert the latest cleaned message of each post into a keyed copy of the incremental table."""
    out = catalog.run_folder(spark, "merge_latest_post_versions")
    merged = merge_latest(catalog.read(spark, root, "post_sink"), stream_clean_rows(spark, root), batch_id)
    overwrite_table(merged, f"{out}/merged")
    return read_sink(spark, f"{out}/merged")


def current_batch_number_query(spark: SparkSession, root: str) -> DataFrame:
    """The latest batch number of the ledger, 0 when it is empty."""
    return current_batch_number(catalog.read(spark, root, "load_ledger"))


def repaired(table: DataFrame, objects: DataFrame, last_faulty_batch: int) -> DataFrame:
    """One row per key of `table`, the one of its first load, with values of the older loader made anew.

    Rows of batches up to `last_faulty_batch` take follower count and category from the key's first
    lake record that has a text for them, and keep their own where no record has one.
    """
    standing = first_by_key(table.filter("unique_id is not null").select(*SINK_COLUMNS), ["unique_id"],
                            ["batch_id", *SINK_COLUMNS])

    def first_text(name: str):
        place = F.struct("last_modified", "object_key", "line_no", name)
        return F.min(F.when(F.col(name).isNotNull(), place))[name].alias(f"lake_{name}")

    texts = (lake_posts(objects).filter("unique_id is not null").groupBy("unique_id")
             .agg(first_text("follower_count"), first_text("category")))
    old = F.col("batch_id") <= last_faulty_batch
    count, category = old & F.col("lake_follower_count").isNotNull(), old & F.col("lake_category").isNotNull()
    return standing.join(texts, "unique_id", "left").withColumns({
        "follower_count": F.when(count, parse_count("lake_follower_count")).otherwise(F.col("follower_count")),
        "category": F.when(category, split_list(allowed_or_null("lake_category"))).otherwise(F.col("category")),
        "category_outlier": F.when(category, outlier("lake_category")).otherwise(F.col("category_outlier")),
    }).select(*SINK_COLUMNS)


def repair_table(spark: SparkSession, objects: DataFrame, sink: str | Jdbc, rejects: str,
                 last_faulty_batch: int = 240) -> None:
    """Repair the table at `sink` in place; rows without a key go to `rejects`.

    A Parquet table is switched to the repaired rows in one step when they are complete. A database
    table is overwritten from a folder that holds them all.
    """
    table = read_sink(spark, sink)
    table.filter("unique_id is null").write.mode("append").parquet(rejects)
    rows = repaired(table, objects, last_faulty_batch)
    if isinstance(sink, Jdbc):
        staged = catalog.run_folder(spark, "repaired_table")
        rows.write.parquet(staged)
        overwrite_table(spark.read.parquet(staged), sink)
    else:
        replace_rows(rows, sink)


def repair_incremental_table(spark: SparkSession, root: str) -> DataFrame:
    """Repair a copy of the incremental table from the lake and read it back."""
    out = catalog.run_folder(spark, "repair_incremental_table")
    overwrite_table(catalog.read(spark, root, "post_sink").select(*SINK_COLUMNS), f"{out}/sink")
    repair_table(spark, catalog.read(spark, root, "post_lake"), f"{out}/sink", f"{out}/rejects")
    return read_sink(spark, f"{out}/sink")


def compact_table_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge the files of a copy of the incremental table and of its ledger, and read the table back.

    Both copies start with a file per batch number, as the streaming load leaves them.
    """
    out = catalog.run_folder(spark, "compact_table_files")
    for name in ("post_sink", "load_ledger"):
        rows = catalog.read(spark, root, name)
        last = current_batch_number(rows).first()["batch_id"]
        rows.repartitionById(last + 1, F.col("batch_id").cast("int")).write.parquet(f"{out}/{name}")
        merge_files(spark, f"{out}/{name}")
    return read_sink(spark, f"{out}/post_sink")


# ---- reference SQL (DuckDB) stating what the queries above return --------------------------

LATEST_BATCH_NUMBER_SQL = """
SELECT CAST(coalesce(max(batch_id), 0) AS BIGINT) AS batch_id FROM load_ledger
"""
