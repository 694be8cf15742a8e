"""Tests that each named query with a reference SQL statement returns exactly the same result."""

from importlib import import_module

import pytest

from talkgauge.plans.catalog import named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
QUERIES_WITH_FIXED_ROWS_OR_STORAGE = (
    "dashboard_panels",
    "tag_counts",
    "purge_expired_videos",
    "evaluate_sentiment_lexicon",
    "analyze_transcripts",
    "tag_themes",
    "upsert_sentiment_results",
    "stream_events_to_results",
    "stream_negative_mentions",
)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_and_sample_data(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES_WITH_FIXED_ROWS_OR_STORAGE)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, STATEMENTS[name])
