"""What changes in the message log from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import catalog
from postlake.functions import day_of, normalized_tags
from postlake.plans.messages import stream_clean_rows

WEEK = 7


def trending_tags(posts: DataFrame, top: int = 10) -> DataFrame:
    """The `top` tags of each day by gain over the seven days before: day, rank, tag, posts, week_posts, gain.

    `posts` has `timestamp`, `unique_id` and `tag_list`; rows without a unique_id are ignored. A post counts once a
    day for each of its tags, and gain is seven times its tag's posts less those of the week. Days that have no
    full week behind them since the first day are left out, and so are tags that gain nothing.
    """
    catalog.work_root(posts.sparkSession)
    tagged = (posts.filter("unique_id is not null")
              .select(day_of("timestamp").alias("day"), "unique_id", F.explode_outer(normalized_tags("tag_list")).alias("tag")))
    # Rows without a tag stay as a null tag, since their day counts as one with rows.
    counted = tagged.distinct().groupBy("day", "tag").agg(F.count("*").alias("posts")).checkpoint()
    first = counted.agg(F.min("day")).first()[0]
    # Each day's count also goes to the seven days after it, which sums the weeks without a join on ranges.
    ahead = (counted.filter("tag is not null").select("day", "tag", "posts", F.explode(F.sequence(F.lit(0), F.lit(WEEK))).alias("after"))
             .groupBy(F.date_add("day", F.col("after")).alias("day"), "tag")
             .agg(F.sum(F.when(F.col("after") == 0, F.col("posts")).otherwise(0)).alias("posts"),
                  F.sum(F.when(F.col("after") > 0, F.col("posts")).otherwise(0)).alias("week_posts")))
    gains = (ahead.withColumn("gain", WEEK * F.col("posts") - F.col("week_posts"))
             .filter((F.col("gain") > 0) & (F.col("day") >= F.date_add(F.lit(first), WEEK))))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "tag"))
    return (gains.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("day", "rank", "tag", "posts", "week_posts", "gain"))


def trending_tags_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags per day that gain most in the message log over the week before."""
    return trending_tags(stream_clean_rows(spark, root))
