"""Each query with reference SQL returns what DuckDB returns for that SQL over the same tables."""

from __future__ import annotations

import pytest

from postlake.plans import audits, ingest, loads, messages, upstream
from tests.compare import diff, duckdb_rows, spark_rows

TABLES = ["post_messages", "post_lake", "post_source", "post_submissions", "post_sink", "load_ledger"]

CASES = [
    (upstream.parse_follower_count, upstream.FOLLOWER_COUNTS_SQL),
    (upstream.expand_count_suffix_as_coded, upstream.SUFFIX_EXPANSION_AS_CODED_SQL),
    (upstream.replace_description_placeholders, upstream.DESCRIPTIONS_WITHOUT_PLACEHOLDERS_SQL),
    (upstream.strip_tag_separators, upstream.TAGS_WITHOUT_COMMAS_SQL),
    (upstream.null_invalid_categories, upstream.ALLOWED_CATEGORY_OR_NULL_SQL),
    (upstream.category_outliers, upstream.REJECTED_CATEGORY_TEXT_SQL),
    (upstream.split_category_list, upstream.CATEGORY_AS_LIST_SQL),
    (upstream.source_row_at_position, upstream.SOURCE_ROWS_AT_POSITIONS_SQL),
    (upstream.tag_frequency, upstream.TAG_FREQUENCY_SQL),
    (upstream.top_tags_per_category, upstream.TOP_TAGS_PER_CATEGORY_SQL),
    (upstream.poster_post_counts, upstream.POSTER_POST_COUNTS_SQL),
    (upstream.shared_image_sources, upstream.SHARED_IMAGES_SQL),
    (upstream.duplicate_post_clusters, upstream.IMAGE_LINKED_CLUSTERS_SQL),
    (messages.partition_offset_gaps, messages.PARTITION_OFFSET_GAPS_SQL),
    (messages.late_message_report, messages.LATE_MESSAGES_SQL),
    (audits.sink_integrity_audit, audits.SINK_KEY_DEFECTS_SQL),
    (audits.sink_rows_per_batch, audits.SINK_ROWS_PER_BATCH_SQL),
    (audits.ledger_integrity_audit, audits.LEDGER_DEFECTS_SQL),
    (loads.current_batch_number_query, loads.LATEST_BATCH_NUMBER_SQL),
    (ingest.submission_duplicate_resends, ingest.RESENT_SUBMISSIONS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, query, sql, scale):
    tables = f"{data_dir}/{scale}"
    df = query(spark, tables)
    cols, expected = duckdb_rows(sql, tables, TABLES)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
