"""Tests for dashboard panels on small inputs with hand-computed expected results."""

import pytest

from talkgauge import schemas
from talkgauge.operators import panels, passages
from tests.support import assert_same_rows, make_timestamp, table


def make_sentiment_df(spark, labels_by_chunk: dict[int, list[str]]):
    rows = [
        (1, make_timestamp(), chunk_no, "text", labels)
        for chunk_no, labels in labels_by_chunk.items()
    ]
    return table(spark, schemas.SENTIMENT_RESULTS, rows)


@pytest.fixture
def sentiment(spark):
    return make_sentiment_df(
        spark,
        {0: ["positive"], 1: ["positive"], 2: ["neutral"], 4: ["negative"], 5: []},
    )


@pytest.fixture
def mentions(spark):
    chunk_nos_by_tag = {
        "Rome": [0, 1, 4, 9],
        "Ada": [1, 1, 7],
        "Oslo": [2],
        "rome": [4],
    }
    rows = [
        (1, make_timestamp(), chunk_no, "text", tag)
        for tag, chunk_nos in chunk_nos_by_tag.items()
        for chunk_no in chunk_nos
    ]
    return table(spark, schemas.ENTITY_RESULTS, rows)


def test_distribution_excludes_unlabelled_rows(sentiment):
    expected = [("positive", 2, 50.0), ("neutral", 1, 25.0), ("negative", 1, 25.0)]
    assert_same_rows(panels.sentiment_distribution(sentiment), expected)


def test_timeline_keeps_empty_buckets(sentiment):
    counts = [row.n for row in panels.sentiment_timeline(sentiment).collect()]
    assert (counts.count(1), counts.count(None)) == (4, 14)


def test_timeline_uses_explicit_bucket_width(sentiment):
    timeline_df = panels.sentiment_timeline(sentiment, bucket_width=2).drop(
        "bucket_width"
    )
    assert timeline_df.count() == 9
    assert_same_rows(
        timeline_df.dropna(),
        [(0, "positive", 2), (2, "neutral", 1), (4, "negative", 1)],
    )


@pytest.mark.parametrize("span, width", [(833, 1), (834, 2), (1667, 5)])
def test_timeline_bucket_width_grows_with_span(spark, span, width):
    timeline_df = panels.sentiment_timeline(
        make_sentiment_df(spark, {-1: [], span - 1: []})
    )
    assert {row.bucket_width for row in timeline_df.collect()} == {width}


def test_tag_positions(mentions):
    expected = [("Rome", 1, 4, 0, 2.5), ("Ada", 2, 3, 1, 1.0), ("Oslo", 3, 1, 2, 2.0)]
    assert_same_rows(panels.tag_positions(mentions, k=3), expected)


def test_unique_count_uses_distinct_positions_not_tags(mentions):
    assert_same_rows(panels.tag_counts(mentions), [(9, 6, 4)])


def test_top_summary_excludes_summaries_over_max_length(spark):
    rows = [(1, make_timestamp(), summary) for summary in ("b", "a", "x" * 5001)]
    top_summary_df = panels.top_summary(table(spark, schemas.SUMMARY_RESULTS, rows))
    assert_same_rows(top_summary_df, [(False, "a", 1), (True, None, 1)])


def test_time_range_filter_is_inclusive(spark):
    df = table(
        spark,
        "ts TIMESTAMP",
        [(make_timestamp(microseconds=offset),) for offset in range(4)] + [(None,)],
    )
    filtered_df = panels.filter_time_range(
        df, make_timestamp(microseconds=1), make_timestamp(microseconds=2)
    )
    assert_same_rows(
        filtered_df,
        [(make_timestamp(microseconds=1),), (make_timestamp(microseconds=2),)],
    )


def test_search_matches_whole_tokens_case_insensitively(spark):
    texts = ["ΟΔΟΣ:α and more words", "οδος", "οδοςα", "none"]
    df = table(
        spark,
        schemas.SENTIMENT_RESULTS,
        [
            (1, make_timestamp(), chunk_no, text, [])
            for chunk_no, text in enumerate(texts)
        ],
    )
    assert_same_rows(
        passages.search_passages(df, ["Οδος"]).select("hit_rank", "chunk_no"),
        [(1, 1), (2, 0)],
    )
    with pytest.raises(ValueError):
        passages.search_passages(df, [])
