"""Jobs and reports over the upstream post table (the table the ingest draws from).

The per-column rules (count parsing, placeholders, tags, categories) are shown here
one at a time, each keyed by the table's row id `index`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake import catalog
from postlake.domain import ALLOWED_CATEGORIES, IMAGE_PLACEHOLDER, SOURCE_COLUMNS
from postlake.functions import (
    allowed_or_null,
    expand_suffix,
    normalized_tags,
    outlier,
    parse_count,
    replace_placeholders,
    split_list,
    strip_separator,
)
from postlake.functions.json import to_messages
from postlake.operators import sample_with_replacement, slice_rows
from postlake.sources import overwrite_table, read_table


def _source(spark: SparkSession, root: str) -> DataFrame:
    return catalog.read(spark, root, "post_source")


def snapshot_source_table(spark: SparkSession, root: str, num_ranges: int | None = None) -> DataFrame:
    """Copy the whole upstream table into a replaced table, reading it in ranges of `index`.

    The ranges hold about equally many rows and cover every value, so each row is read once
    whatever their number; by default there are as many as tasks can run at once.
    """
    rows = read_table(spark, catalog.table_path(root, "post_source"), partition_column="index",
                      num_partitions=num_ranges or spark.sparkContext.defaultParallelism)
    out = catalog.run_folder(spark, "snapshot_source_table")
    overwrite_table(rows, f"{out}/post_source")
    return read_table(spark, f"{out}/post_source")


def source_row_at_position(spark: SparkSession, root: str, offset: int = 37, limit: int = 5) -> DataFrame:
    """Rows at 0-based positions offset .. offset+limit-1 in index order."""
    return slice_rows(_source(spark, root), ["index"], offset, limit, position="position")


def sample_source_with_replacement(spark: SparkSession, root: str, draws: int = 11001, seed: int = 100) -> DataFrame:
    """A seeded uniform sample with replacement of upstream rows, one row per draw."""
    return sample_with_replacement(spark, _source(spark, root).select(*SOURCE_COLUMNS), draws, seed)


def encode_posts_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Each upstream row as an ASCII JSON message holding all twelve columns, NULLs kept."""
    src = _source(spark, root)
    return src.select("index", to_messages(SOURCE_COLUMNS).alias("value"))


def parse_follower_count(spark: SparkSession, root: str) -> DataFrame:
    """Abbreviated follower counts read as whole numbers."""
    return _source(spark, root).select("index", "follower_count", parse_count("follower_count").alias("followers"))


def expand_count_suffix_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Textual suffix expansion of follower counts, as earlier snapshot loads stored them, for comparison."""
    return _source(spark, root).select("index", "follower_count", expand_suffix("follower_count").alias("expanded"))


def replace_description_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions with the placeholder and the empty text replaced by NULL."""
    return _source(spark, root).select("index", replace_placeholders("description").alias("description"))


def strip_tag_separators(spark: SparkSession, root: str) -> DataFrame:
    """Tag lists with every comma removed."""
    return _source(spark, root).select("index", strip_separator("tag_list").alias("tag_list"))


def null_invalid_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories kept only when allowed, else NULL, rows kept."""
    return _source(spark, root).select("index", allowed_or_null("category").alias("category"))


def category_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The rejected category text, NULL when the category is allowed or NULL."""
    return _source(spark, root).select("index", outlier("category").alias("category_outlier"))


def split_category_list(spark: SparkSession, root: str) -> DataFrame:
    """The validated category as a list column, as the stream table stores it."""
    return _source(spark, root).select("index", split_list(allowed_or_null("category")).alias("category"))


def _tagged(df: DataFrame) -> DataFrame:
    return df.select("*", F.explode(normalized_tags("tag_list")).alias("tag"))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct posts per normalised tag."""
    return (_tagged(_source(spark, root)).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("posts")))


def top_tags_per_category(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The most used normalised tags of each allowed category, ranked."""
    src = _source(spark, root).filter(F.col("category").isin(list(ALLOWED_CATEGORIES)))
    counts = _tagged(src).groupBy("category", "tag").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over one row per (category, tag), after the aggregation.
    order = Window.partitionBy("category").orderBy(F.col("rows").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("category", "rank", "tag", "rows")


def poster_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct posts and the largest readable follower count per poster."""
    src = _source(spark, root).filter(F.col("poster_name").isNotNull())
    return src.groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("unique_id").alias("posts"),
        F.max(parse_count("follower_count")).alias("max_followers"))


def _image_links(spark: SparkSession, root: str) -> DataFrame:
    src = _source(spark, root)
    return src.filter(F.col("unique_id").isNotNull() & F.col("image_src").isNotNull()
                      & (F.col("image_src") != IMAGE_PLACEHOLDER))


def shared_image_sources(spark: SparkSession, root: str) -> DataFrame:
    """Images carried by at least two distinct posts, with posts and rows."""
    return (_image_links(spark, root).groupBy("image_src")
            .agg(F.count_distinct("unique_id").alias("posts"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("posts") >= 2))


def duplicate_post_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Post keys linked through shared images, grouped into connected clusters."""
    from postlake.operators.components import connected_components

    links = _image_links(spark, root).select(F.col("unique_id").alias("node"), F.col("image_src").alias("via"))
    # Only images shared by two or more keys link anything; the rounds run on those links alone.
    shared = links.groupBy("via").agg(F.count_distinct("node").alias("_n")).filter("_n >= 2").select("via")
    comp = connected_components(spark, links.join(shared, "via", "left_semi"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).filter("cluster_size >= 2")
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("unique_id"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def impute_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Suggested categories from title, tags and description, with a held-out test split."""
    from postlake.operators.classify import impute_categories

    return impute_categories(_source(spark, root))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tags found on the same posts, and how much more often than by chance (`lift`).

    A post carries the tags of all its rows, each once, so repeated rows change nothing.
    """
    tags = F.array_sort(F.array_distinct(F.flatten(F.collect_set(normalized_tags("tag_list")))))
    posts = _source(spark, root).filter("unique_id is not null").groupBy("unique_id").agg(tags.alias("tags"))
    total = posts.count()
    # Each tag is also paired with itself, which counts the posts that carry it.
    pairs = (posts.select("tags", F.posexplode("tags").alias("at", "tag_a"))
             .select("tag_a", F.explode(F.slice("tags", F.col("at") + 1, F.size("tags") - F.col("at"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))
    single = pairs.filter("tag_a = tag_b")
    return (pairs.filter("tag_a <> tag_b")
            .join(single.select("tag_a", F.col("posts").alias("with_a")), "tag_a")
            .join(single.select("tag_b", F.col("posts").alias("with_b")), "tag_b")
            .select("tag_a", "tag_b", "posts", (F.col("posts").cast("double") * total
                                                / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift")))


# ---- reference SQL (DuckDB) stating what the queries above return --------------------------

_ALLOWED_LIST = ", ".join(f"'{c}'" for c in ALLOWED_CATEGORIES)
_COUNT_TEXT = r"regexp_replace(follower_count, '^\s+|\s+$', '', 'g')"
_COUNT_VALUE = rf"""CASE WHEN regexp_full_match({_COUNT_TEXT}, '[0-9]{{1,12}}(\.[0-9]{{1,6}})?[kKmM]?')
    THEN CAST(floor(CAST(regexp_extract({_COUNT_TEXT}, '^[0-9]+(\.[0-9]+)?', 0) AS DECIMAL(18,6))
         * CASE lower(right({_COUNT_TEXT}, 1)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END) AS BIGINT)
    END"""

FOLLOWER_COUNTS_SQL = f"""
SELECT "index", follower_count, {_COUNT_VALUE} AS followers FROM post_source
"""

SUFFIX_EXPANSION_AS_CODED_SQL = """
SELECT "index", follower_count,
       CASE WHEN suffix(follower_count, 'k') THEN replace(follower_count, 'k', '000')
            WHEN suffix(follower_count, 'M') THEN replace(follower_count, 'M', '000000')
            ELSE follower_count END AS expanded
FROM post_source
"""

DESCRIPTIONS_WITHOUT_PLACEHOLDERS_SQL = """
SELECT "index", CASE WHEN description IN ('No description available Story format', '') THEN NULL
                     ELSE description END AS description
FROM post_source
"""

TAGS_WITHOUT_COMMAS_SQL = """
SELECT "index", replace(tag_list, ',', '') AS tag_list FROM post_source
"""

ALLOWED_CATEGORY_OR_NULL_SQL = f"""
SELECT "index", CASE WHEN category IN ({_ALLOWED_LIST}) THEN category END AS category FROM post_source
"""

REJECTED_CATEGORY_TEXT_SQL = f"""
SELECT "index", CASE WHEN category NOT IN ({_ALLOWED_LIST}) THEN category END AS category_outlier FROM post_source
"""

CATEGORY_AS_LIST_SQL = f"""
SELECT "index", CASE WHEN category IN ({_ALLOWED_LIST}) THEN [category] END AS category FROM post_source
"""

SOURCE_ROWS_AT_POSITIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "index") - 1 + 37 AS BIGINT) AS position, *
FROM (SELECT * FROM post_source ORDER BY "index" LIMIT 5 OFFSET 37)
"""

_TAGS = r"""
  SELECT DISTINCT "index", unique_id, category, tag FROM (
    SELECT "index", unique_id, category,
           lower(regexp_replace(unnest(string_split(coalesce(tag_list, ''), ',')), '^\s+|\s+$', '', 'g')) AS tag
    FROM post_source)
  WHERE tag <> '' AND tag <> 'no tags'
"""

TAG_FREQUENCY_SQL = f"""
WITH tags AS ({_TAGS})
SELECT tag, count(*) AS "rows", count(DISTINCT unique_id) AS posts FROM tags GROUP BY tag
"""

TOP_TAGS_PER_CATEGORY_SQL = f"""
WITH tags AS ({_TAGS}),
counts AS (SELECT category, tag, count(*) AS "rows" FROM tags WHERE category IN ({_ALLOWED_LIST})
           GROUP BY category, tag),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY "rows" DESC, tag) AS INTEGER) AS "rank"
           FROM counts)
SELECT category, "rank", tag, "rows" FROM ranked WHERE "rank" <= 5
"""

POSTER_POST_COUNTS_SQL = f"""
SELECT poster_name, count(*) AS "rows", count(DISTINCT unique_id) AS posts, max({_COUNT_VALUE}) AS max_followers
FROM post_source WHERE poster_name IS NOT NULL GROUP BY poster_name
"""

SHARED_IMAGES_SQL = """
SELECT image_src, count(DISTINCT unique_id) AS posts, count(*) AS "rows"
FROM post_source
WHERE unique_id IS NOT NULL AND image_src IS NOT NULL AND image_src <> 'no-image'
GROUP BY image_src HAVING count(DISTINCT unique_id) >= 2
"""

IMAGE_LINKED_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT unique_id AS node, image_src AS via FROM post_source
  WHERE unique_id IS NOT NULL AND image_src IS NOT NULL AND image_src <> 'no-image'),
pairs AS (SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b USING (via)),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
comp AS (SELECT a AS unique_id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT unique_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM comp QUALIFY count(*) OVER (PARTITION BY cluster_id) >= 2
"""
