"""The batch job and the reports over the raw JSON lake.

The lake is read once per job with the fixed lake schema; corrupt lines are set aside
(never mixed into the snapshot), records are de-duplicated on the full row, filtered
to allowed media types and categories, cleaned, and the snapshot table is replaced.

Run as a job:  python -m postlake batch LAKE SNAPSHOT REJECTS [--lake-format objects|json]
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import catalog
from postlake.domain import (
    ALLOWED_CATEGORIES,
    ALLOWED_MEDIA,
    CORRUPT,
    DESCRIPTION_PLACEHOLDER,
    LAKE_COLUMNS,
    SNAPSHOT_COLUMNS,
)
from postlake.functions import parse_count
from postlake.operators import distinct_rows, keep_allowed, preview
from postlake.plans.cleaning import clean_batch
from postlake.sources import corrupt_lines, lake_rejects, overwrite_table, read_lake_files, read_lake_records, split_corrupt


def lake_records(spark: SparkSession, lake: str, lake_format: str = "objects") -> DataFrame:
    """Lake records with object_key: from a table of objects ("objects") or JSON Lines files ("json")."""
    if lake_format == "json":
        return read_lake_files(spark, lake)
    return read_lake_records(spark.read.parquet(lake))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return lake_records(spark, catalog.table_path(root, "post_lake"))


def _good(spark: SparkSession, root: str) -> DataFrame:
    good, _ = split_corrupt(_records(spark, root))
    return good.select(*LAKE_COLUMNS)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned batch snapshot of the lake in `root`, as a lazy frame."""
    return clean_batch(_good(spark, root))


def run_batch(spark: SparkSession, lake: str, snapshot_table: str, rejects_table: str,
              lake_format: str = "objects", max_writers: int | None = None) -> None:
    """The batch job: write corrupt lines to the rejects table, replace the snapshot table."""
    # Both outputs come from one parse of the lake; the parsed records spill to disk if needed.
    records = lake_records(spark, lake, lake_format).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_table(corrupt_lines(records), rejects_table, max_writers=max_writers)
        good, _ = split_corrupt(records)
        overwrite_table(clean_batch(good.select(*LAKE_COLUMNS)), snapshot_table, max_writers=max_writers)
    finally:
        records.unpersist()


# ---- queries over the lake ------------------------------------------------------------------


def read_lake_records_query(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank lake line with its object, the lake fields and the corrupt text."""
    return _records(spark, root)


def batch_clean_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job into a fresh folder and return the snapshot table it wrote."""
    out = catalog.run_folder(spark, "batch_clean_snapshot")
    run_batch(spark, catalog.table_path(root, "post_lake"), f"{out}/snapshot", f"{out}/rejects")
    return spark.read.parquet(f"{out}/snapshot")


def batch_raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load the lake as read (uncleaned, corrupt lines included) into a replaced snapshot table."""
    out = catalog.run_folder(spark, "batch_raw_snapshot")
    raw = _records(spark, root).select(*LAKE_COLUMNS, CORRUPT)
    overwrite_table(raw, f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


def lake_corrupt_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejects output of the batch job: every corrupt lake line with its object and reasons."""
    out = catalog.run_folder(spark, "lake_corrupt_quarantine")
    overwrite_table(lake_rejects(catalog.read(spark, root, "post_lake")), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def distinct_lake_rows(spark: SparkSession, root: str) -> DataFrame:
    """Full-row distinct of lake records without downloaded, before any value cleaning."""
    return distinct_rows(_good(spark, root), drop=["downloaded"])


def filter_allowed_media(spark: SparkSession, root: str) -> DataFrame:
    """Lake records whose media type is exactly one of the allowed three."""
    return keep_allowed(_good(spark, root), "is_image_or_video", ALLOWED_MEDIA)


def filter_allowed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Lake records whose category is exactly one of the allowed thirteen."""
    return keep_allowed(_good(spark, root), "category", ALLOWED_CATEGORIES)


# Order of the deterministic preview: key first, then the remaining columns.
PREVIEW_ORDER = ["unique_id", "index", "title", "follower_count", "description", "tag_list", "image_src",
                 "save_location", "category", "is_image_or_video"]


def preview_clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 snapshot rows in a stated order, ranked from 1."""
    ranked = preview(snapshot(spark, root), PREVIEW_ORDER, limit=20, rank="rank")
    return ranked.select("rank", *SNAPSHOT_COLUMNS)


def category_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct posts per category of the snapshot."""
    return (snapshot(spark, root).groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("posts")))


def media_type_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per (category, media type) and their share of the category's posts."""
    media = [F.count_if(F.col("is_image_or_video") == m) > 0 for m in ALLOWED_MEDIA]
    posts = snapshot(spark, root).groupBy("category", "unique_id").agg(*[m.alias(f"m{i}") for i, m in enumerate(media)])
    per_type = F.array(*[F.struct(F.lit(m).alias("is_image_or_video"), F.max(f"m{i}").alias("seen"),
                                  F.count_if(F.col(f"m{i}") & F.col("unique_id").isNotNull()).alias("posts"))
                         for i, m in enumerate(ALLOWED_MEDIA)])
    counted = posts.groupBy("category").agg(F.count("unique_id").alias("all"), per_type.alias("types"))
    return (counted.select("category", "all", F.inline("types")).filter("seen")
            .select("category", "is_image_or_video", "posts",
                    F.when(F.col("all") > 0, F.col("posts") / F.col("all")).alias("share")))


def follower_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Row count and follower count statistics per category of the snapshot."""
    f = F.col("follower_count")
    return (snapshot(spark, root).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count(f).alias("counted"), F.min(f).alias("min_followers"),
        F.max(f).alias("max_followers"), F.sum(f).alias("sum_followers"),
        (F.sum(f) / F.count(f)).cast("double").alias("avg_followers")))


def approx_follower_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of follower counts per category.

    One pass with a mergeable quantile summary per category; each returned value is a
    value of the data whose rank is within 1/accuracy of the requested rank.
    """
    f = F.col("follower_count")
    q = F.percentile_approx(f, [0.5, 0.9, 0.99], accuracy)
    return (snapshot(spark, root).filter(f.isNotNull()).groupBy("category")
            .agg(F.count(f).alias("counted"), q.alias("_q"))
            .select("category", "counted", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def unparseable_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Follower count texts of the lake that the count rule cannot read, with how often they occur."""
    good = _good(spark, root)
    bad = good.filter(F.col("follower_count").isNotNull() & parse_count("follower_count").isNull())
    return bad.groupBy("follower_count").agg(F.count(F.lit(1)).alias("records"),
                                             F.count_distinct("unique_id").alias("posts"))


def lake_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per lake field: records, nulls, empties, invalid values and distinct values.

    The eleven fields are unpivoted into (field, value) pairs so that one aggregation
    computes every field's figures.
    """
    good = _good(spark, root)
    int_fields = {"index", "downloaded"}

    def invalid(name: str):
        c = F.col(name)
        if name == "is_image_or_video":
            return c.isNotNull() & ~c.isin(list(ALLOWED_MEDIA))
        if name == "category":
            return c.isNotNull() & ~c.isin(list(ALLOWED_CATEGORIES))
        if name == "follower_count":
            return c.isNotNull() & parse_count(c).isNull()
        if name == "description":
            return c == DESCRIPTION_PLACEHOLDER
        return F.lit(False)

    entries = [F.struct(F.lit(n).alias("field"), F.col(n).cast("string").alias("value"),
                        (F.lit(False) if n in int_fields else (F.col(n) == "")).alias("empty"),
                        F.coalesce(invalid(n), F.lit(False)).alias("invalid"))
               for n in LAKE_COLUMNS]
    long = good.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    v = F.col("value")
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.col("empty")).alias("empties"), F.count_if(F.col("invalid")).alias("invalid"),
        F.count_distinct(v).alias("distinct_values"))



def lake_duplicate_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Lake objects whose whole text repeats, byte for byte, under other object keys.

    One row per repeated body: how many objects hold it, the first object (earliest
    last_modified, then smallest key) and the time span of the copies. Bodies are compared
    exactly.
    """
    objects = catalog.read(spark, root, "post_lake")
    first = F.min(F.struct("last_modified", "object_key"))
    groups = (objects.groupBy("body")
              .agg(F.count(F.lit(1)).alias("copies"), first["object_key"].alias("first_object"),
                   F.min("last_modified").alias("first_modified"), F.max("last_modified").alias("last_modified")))
    return groups.filter(F.col("copies") > 1).select("first_object", "copies", "first_modified", "last_modified")
