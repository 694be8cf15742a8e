"""Tests for data skew handling: operators that split large groups give the same result at any block size."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from talkgauge.models.chat_services import ReplayService
from talkgauge.operators import delivery, groups, mood, tag_network, tags
from talkgauge.operators.dictionary import TermDictionary, with_embedding
from talkgauge.plans import events_sql, mood_sql, tags_sql
from talkgauge.sources.tables import read_table
from tests.support import (
    BASE_TIME,
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    table,
)


@pytest.mark.parametrize("block_size", [1, 4, 25])
@pytest.mark.parametrize(
    "operator, source, statement",
    [
        (mood.mood_curve, "sentiment_index", mood_sql.VIDEO_SENTIMENT_TREND),
        (mood.sustained_passages, "sentiment_index", mood_sql.SENTIMENT_RUNS),
        (tags.discussion_spans, "entity_index", tags_sql.TAG_DISCUSSION_SPANS),
        (delivery.missing_stretches, "topic_records", events_sql.CHUNK_GAPS),
    ],
    ids=["curve", "runs", "spans", "gaps"],
)
def test_results_are_independent_of_block_size(
    spark, medium_dir, operator, source, statement, block_size
):
    result_df = operator(read_table(spark, medium_dir, source), block_size=block_size)
    assert_matches_sql(result_df, medium_dir, statement)


@pytest.mark.parametrize("tile_size", [1, 3])
def test_cooccurrence_is_independent_of_tile_size(spark, odd_dir, tile_size):
    pairs_df = tag_network.cooccurrence(
        read_table(spark, odd_dir, "entity_index"), tile_size
    )
    assert_matches_sql(pairs_df, odd_dir, tags_sql.TAG_COOCCURRENCE)


@pytest.mark.parametrize("block_size", [1, 7, groups.BLOCK_SIZE])
def test_medians_are_exact(spark, block_size):
    rng = Random(block_size)
    positions_by_key = {
        key: rng.choices([None, *range(-10, 30)], k=key) for key in range(1, 60)
    } | {0: [None]}
    df = table(
        spark,
        "key INT, place INT",
        [(key, p) for key, positions in positions_by_key.items() for p in positions],
    )
    expected = []
    for key, positions in positions_by_key.items():
        non_null_positions = [
            position for position in positions if position is not None
        ]
        median = (
            float(statistics.median(non_null_positions)) if non_null_positions else None
        )
        expected.append(
            (key, len(positions), min(non_null_positions, default=None), median)
        )
    assert_same_rows(
        groups.position_statistics(df, ["key"], "place", block_size), expected
    )


@pytest.mark.parametrize("block_size", [2, 16, 1000])
def test_merge_spans_handles_nested_and_overlapping_spans(spark, block_size):
    rng = Random(block_size)
    starts = [(key, rng.randrange(-200, 200)) for key in range(20) for _ in range(25)]
    spans = [
        (key, first, first + rng.choice([0, 0, 1, 5, 50]), 1) for key, first in starts
    ]
    expected = []
    for key, first, last, _ in sorted(spans):
        if expected and expected[-1][0] == key and first - expected[-1][2] <= 3:
            expected[-1][2:] = max(last, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, first, last, 1])
    spans_df = table(spark, "key INT, first BIGINT, last BIGINT, n BIGINT", spans)
    split_spans_df = groups.split_spans_by_block(spans_df, ["n"], block_size)
    assert_same_rows(
        groups.merge_spans(split_spans_df, ["key"], 3, ["n"], block_size), expected
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Return a skewed DataFrame in which a third of the rows share one ``key``.

    Disables auto-broadcast and lowers the AQE thresholds so this small dataset triggers skew join handling.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key_col = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(60_000, numPartitions=8).select(
        key_col, F.xxhash64("id").alias("value")
    )


def test_lookup_join_uses_skew_join_for_hot_key(hot_rows):
    joined_df = groups.lookup_join(
        hot_rows, hot_rows.groupBy("key").agg(F.max("value").alias("most")), ["key"]
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.col("value") < F.col("most")))
    )


def test_learned_embedding_lookup_uses_skew_join_for_frequent_term(hot_rows):
    terms_df = hot_rows.select(F.hex("key").alias("term"), "value")
    vectors_df = terms_df.groupBy("term").agg(
        F.array(F.count("*").cast("float")).alias("embedding")
    )
    embedded_df = with_embedding(terms_df, vectors_df, max_broadcast_bytes=0)
    assert "skew=true" in get_final_plan(
        embedded_df.agg(F.max("value"), F.max("embedding"))
    )


def test_learned_dictionary_lookup_uses_skew_join_for_frequent_term(hot_rows):
    term_counts_df = hot_rows.groupBy(F.hex("key").alias("term")).count()
    terms_col = F.array(F.hex("key"), F.hex("value"))
    translated_df = TermDictionary(term_counts_df, max_inline_terms=0).translate(
        hot_rows, terms_col, "counts"
    )
    assert "skew=true" in get_final_plan(translated_df.agg(F.max("counts")))


def test_replay_service_uses_skew_join_for_video_with_many_replies(hot_rows):
    replies_df = hot_rows.select(
        F.col("key").alias("doc_id"),
        F.col("value").alias("reply_id"),
        F.lit(BASE_TIME).alias("received_at"),
        F.lit(200).alias("http_status"),
        F.lit('{"choices": [{"message": {"content": "made up"}}]}').alias("body"),
    )
    requests_df = hot_rows.sparkSession.range(100).select(F.col("id").alias("doc_id"))
    responses_df = ReplayService(replies_df).answer(
        requests_df.withColumn("request_json", F.lit("{}"))
    )
    assert "skew=true" in get_final_plan(responses_df)


def test_dictionary_with_oversized_entry_falls_back_to_join_with_same_values(spark):
    oversized_term = "x" * 100_000
    schema = "term STRING, weight INT"
    small_entries = [("good", 1), (None, 7)]
    assert TermDictionary(table(spark, schema, small_entries)).is_inline

    dictionary = TermDictionary(
        table(spark, schema, [*small_entries, (oversized_term, 2)])
    )
    df = table(
        spark, "terms ARRAY<STRING>", [(["good", oversized_term, "other", None],)]
    )
    assert not dictionary.is_inline
    assert dictionary.translate(df, F.col("terms"), "weights").first().weights == [
        1,
        2,
        None,
        None,
    ]


def test_lookup_join_is_null_safe(spark):
    df = table(spark, "key INT", [(None,), (1,), (2,)])
    lookup_df = table(spark, "key INT, name STRING", [(None, "none"), (1, "one")])
    assert_same_rows(
        groups.lookup_join(df, lookup_df, ["key"], "left"),
        [(None, "none"), (1, "one"), (2, None)],
    )
