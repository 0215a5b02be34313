"""Jobs and reports over the message log, read as a batch table.

Every report starts from the same parsed frame (`parse_messages`) so the corrupt-payload
rule is identical everywhere: a payload is valid only when it is UTF-8 text holding
exactly one JSON object whose `index` is a JSON integer within 32 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import catalog
from postlake.domain import ARRIVAL_ORDER, CONTRACT_FIELDS, CORRUPT
from postlake.functions import hour_of
from postlake.operators import exclude_known, first_by_key
from postlake.operators.contract import validate
from postlake.plans.cleaning import STREAM_CLEAN_COLUMNS, clean_stream
from postlake.sources import parse_messages
from postlake.sources.json_options import STRICT_JSON
from postlake.sources.messages import message_rejects, reject_columns, with_payload


def _log(spark: SparkSession, root: str) -> DataFrame:
    return catalog.read(spark, root, "post_messages")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_messages(_log(spark, root))


def _valid_keyed(spark: SparkSession, root: str) -> DataFrame:
    p = _parsed(spark, root)
    return p.filter(F.col(CORRUPT).isNull() & F.col("unique_id").isNotNull())


def parse_message_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each message parsed with the fixed stream schema, corrupt payloads flagged."""
    return _parsed(spark, root)


def stream_clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stream cleaning rules applied to every valid message, nothing loaded."""
    return clean_stream(_parsed(spark, root))


def dedup_posts_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned message per post key: the earliest by (timestamp, partition, offset)."""
    return first_by_key(stream_clean_rows(spark, root), ["unique_id"], ARRIVAL_ORDER).select(*STREAM_CLEAN_COLUMNS)


def exclude_known_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned messages whose key the incremental table does not hold yet."""
    known = catalog.read(spark, root, "post_sink").filter(F.col("unique_id").isNotNull())
    return exclude_known(stream_clean_rows(spark, root), known, ["unique_id"])


def stream_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages the stream job rejects: corrupt payloads and messages without a post key."""
    out = catalog.run_folder(spark, "stream_message_rejects")
    message_rejects(_log(spark, root)).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def validate_message_contract(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload passes the ingest contract, with the coerced fields."""
    accepted, _ = validate(_log(spark, root), payload="value", keep=("partition", "offset"))
    return accepted.select("partition", "offset", *CONTRACT_FIELDS)


def approx_distinct_posts_hourly(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per UTC hour: an HLL sketch estimate of distinct post keys and the exact message count.

    Sketches with 2^lg_k buckets (about 0.8% relative error at 14) are merged across
    partitions; small hours stay exact because the sketch lists its keys until it fills.
    Sketches skip empty text, so keys get a constant first character.
    """
    v = _valid_keyed(spark, root)
    return (v.groupBy(hour_of("timestamp").alias("hour"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), "unique_id"), lg_k)).alias("approx_posts"),
                 F.count(F.lit(1)).alias("messages")))


def approx_heavy_hitter_posts(spark: SparkSession, root: str, share: float = 0.0075,
                              max_items: int = 10000) -> DataFrame:
    """Posts holding a large share of all valid messages, from one mergeable frequent-items sketch.

    The sketch tracks `max_items` counters per partial aggregate, so its count error is
    far below 0.5% of the messages; keys whose estimate reaches `share` of all messages
    are reported.
    """
    v = _valid_keyed(spark, root)
    k = int(1 / share) + 1
    summary = v.agg(F.count(F.lit(1)).alias("n"),
                    F.expr(f"approx_top_k(unique_id, {k}, {max_items})").alias("top"))
    return (summary.select("n", F.explode("top").alias("t"))
            .filter(F.col("t.count") >= F.col("n") * F.lit(share))
            .select(F.col("t.item").alias("unique_id"), F.col("t.count").cast("bigint").alias("approx_messages")))


def top_posts_by_message_count(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The posts that arrive most often, ranked, with their number of distinct titles."""
    counts = (_valid_keyed(spark, root).groupBy("unique_id")
              .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("title").alias("titles")))
    order = [F.col("messages").desc(), F.col("unique_id").asc()]
    best = counts.orderBy(*order).limit(top)
    # The ranking window sees only the `top` rows kept by the top-k above.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "unique_id", "messages", "titles")


def title_edit_versions(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose title changed between messages, with the first and the last title."""
    v = _valid_keyed(spark, root).filter(F.col("title").isNotNull())
    ordered = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("title"))
    return (v.groupBy("unique_id")
            .agg(F.count_distinct("title").alias("versions"), F.count(F.lit(1)).alias("messages"),
                 F.min(ordered)["title"].alias("first_title"), F.max(ordered)["title"].alias("last_title"))
            .filter(F.col("versions") > 1))


def message_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: rows, distinct records, distinct payloads, keyed records and distinct keys."""
    log = _log(spark, root)
    p = with_payload(log.select("topic", "partition", "offset", "timestamp", "value"))
    keyed = F.col(CORRUPT).isNull() & F.col("unique_id").isNotNull()
    return (p.groupBy(hour_of("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("topic", "partition", "offset").alias("records"),
        F.count_distinct("value").alias("payloads"),
        F.count_distinct(F.when(keyed, F.col("topic")), F.when(keyed, F.col("partition")),
                         F.when(keyed, F.col("offset"))).alias("keyed_records"),
        F.count_distinct(F.when(keyed, F.col("unique_id"))).alias("keys")))


def partition_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: offset range, distinct records, missing offsets inside the range, copies."""
    return (_log(spark, root).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"), F.count(F.lit(1)).alias("_rows"))
        .select("topic", "partition", "first_offset", "last_offset", "records",
                (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                (F.col("_rows") - F.col("records")).alias("copies")))


def late_message_report(spark: SparkSession, root: str, threshold_us: int = 3_600_000_000,
                        block: int = 1_000_000) -> DataFrame:
    """Records whose producer time lags the largest earlier time of their partition by over an hour.

    The running maximum is computed without putting a whole log partition in one task:
    offsets are cut into blocks of `block` offsets, each block's maximum is aggregated,
    the maxima of earlier blocks are combined over the (few) block rows, and the running
    maximum inside a block needs only that block.
    """
    records = _log(spark, root).select("topic", "partition", "offset", "timestamp").dropDuplicates(
        ["topic", "partition", "offset"])
    blocked = records.withColumn("_block", F.floor(F.col("offset") / block))
    per_block = blocked.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per_block.select("topic", "partition", "_block", F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    with_high = (blocked.withColumn("_inside", F.max("timestamp").over(inside))
                 .join(prior, ["topic", "partition", "_block"])
                 .withColumn("_high", F.greatest("_inside", "_prior")))
    lag_us = F.unix_micros("_high") - F.unix_micros("timestamp")
    return (with_high.filter(lag_us > threshold_us)
            .select("topic", "partition", "offset", "timestamp", lag_us.alias("lateness_us")))


def outlier_category_values(spark: SparkSession, root: str) -> DataFrame:
    """Rejected category texts of the stream: messages and distinct posts per text."""
    c = stream_clean_rows(spark, root).filter(F.col("category_outlier").isNotNull())
    return c.groupBy("category_outlier").agg(F.count(F.lit(1)).alias("messages"),
                                             F.count_distinct("unique_id").alias("posts"))


def stream_rejects_by_reason_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per hour of producer time and fault: `body`, `index` or `unique_id`.

    `body` stands alone: the value is not exactly one JSON object. A message with an unusable
    index and no key counts under both.
    """
    parsed = with_payload(_log(spark, root).select("timestamp", "value"))
    rejects = (parsed.filter(F.col(CORRUPT).isNotNull() | F.col("unique_id").isNull())
               .select("timestamp", *reject_columns(parsed)).withColumn("code", F.col("errors")[0]))
    keyless = F.from_json("payload", "unique_id STRING", STRICT_JSON)["unique_id"].isNull()
    reasons = (F.when(F.col("code").isin("invalid_utf8", "malformed_json"), F.array(F.lit("body")))
               .otherwise(F.array_compact(F.array(F.when(F.col("code") == "index_not_int32", F.lit("index")),
                                                  F.when(keyless, F.lit("unique_id"))))))
    return (rejects.select(hour_of("timestamp").alias("hour"), F.explode(reasons).alias("reason"))
            .groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("rejects")))


VERSIONED_COLUMNS = ["index", "title", "follower_count", "tag_list", "is_image_or_video", "image_src", "save_location",
                     "category", "category_outlier"]


def post_version_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per period in which a post stayed the same, with its values and the time it was valid.

    Rows are compared within blocks of one post and one hour, so a post with very many messages is
    spread over tasks. Each block starts from the last state of the post's block before it.
    Copies of a message follow each other and are equal, so they start no version.
    """
    rows = (stream_clean_rows(spark, root).filter("unique_id is not null")
            .select("unique_id", hour_of("timestamp").alias("hour"), F.struct(*ARRIVAL_ORDER).alias("at"),
                    F.struct(*VERSIONED_COLUMNS).alias("state")))
    by_hour = Window.partitionBy("unique_id").orderBy("hour")
    in_hour = Window.partitionBy("unique_id", "hour").orderBy(F.col("at").asc_nulls_first())
    ends = rows.groupBy("unique_id", "hour").agg(F.max_by("state", "at").alias("state"))
    carried = (ends.withColumn("state", F.lag("state").over(by_hour)).filter("state is not null")
               .select("unique_id", "hour", F.lit(None).cast(rows.schema["at"].dataType).alias("at"), "state"))
    changes = (rows.unionByName(carried).withColumn("before", F.lag("state").over(in_hour))
               .filter(F.col("at").isNotNull() & ~F.col("state").eqNullSafe(F.col("before")))
               .select("unique_id", "hour", "at", "state", F.row_number().over(in_hour).alias("number"),
                       F.lead("at.timestamp").over(in_hour).alias("next")))
    blocks = changes.groupBy("unique_id", "hour").agg(F.count(F.lit(1)).alias("versions"),
                                                      F.min("at.timestamp").alias("first"))
    blocks = blocks.select("unique_id", "hour", F.lead("first").over(by_hour).alias("next_block"),
                           (F.sum("versions").over(by_hour) - F.col("versions")).alias("earlier"))
    return (changes.join(blocks, ["unique_id", "hour"])
            .select("unique_id", (F.col("earlier") + F.col("number")).alias("version"),
                    F.col("at.timestamp").alias("valid_from"), F.coalesce("next", "next_block").alias("valid_to"),
                    "state.*"))


# ---- reference SQL (DuckDB) stating what the queries above return --------------------------

PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies
FROM post_messages GROUP BY topic, "partition"
"""

LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM post_messages),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM r)
SELECT topic, "partition", "offset", "timestamp", epoch_us(high) - epoch_us("timestamp") AS lateness_us
FROM h WHERE epoch_us(high) - epoch_us("timestamp") > 3600000000
"""


def stream_reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages the stream job rejects, per reason code, with their share of all messages."""
    log = _log(spark, root)
    total = log.count()
    reasons = message_rejects(log).select(F.explode("errors").alias("reason"))
    return (reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
            .select("reason", "messages", (F.col("messages") / F.lit(max(total, 1))).alias("share")))


def follower_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose follower count changes between messages: the first-wins load keeps only the first.

    One row per post key whose valid messages carry more than one readable count: the
    number of distinct counts, the smallest and largest, and the counts of the earliest
    and latest message by (timestamp, partition, offset) among those with a count.
    """
    clean = stream_clean_rows(spark, root).filter(F.col("unique_id").isNotNull() & F.col("follower_count").isNotNull())
    ordered = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("follower_count"))
    return (clean.groupBy("unique_id")
            .agg(F.count_distinct("follower_count").alias("versions"), F.count(F.lit(1)).alias("messages"),
                 F.min("follower_count").alias("min_followers"), F.max("follower_count").alias("max_followers"),
                 F.min(ordered)["follower_count"].alias("first_followers"),
                 F.max(ordered)["follower_count"].alias("last_followers"))
            .filter(F.col("versions") > 1))
