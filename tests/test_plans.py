"""Tests that physical plans avoid unnecessary shuffles, scans and repeated computation."""

import re

import pytest
from pyspark.sql import functions as F

from talkgauge.functions.payloads import parse_json_object
from talkgauge.jobs import submission
from talkgauge.operators import chunking, enrichment, events, graphs, panels, summaries
from talkgauge.plans import dashboard, inputs, mood, tags
from talkgauge.sources.result_store import INDEX_TABLES, read_indexes
from talkgauge.sources.tables import read_table
from talkgauge.sources.workspace import checkpoint
from tests.support import get_final_plan, get_physical_plan


def test_text_processing_avoids_shuffles_python_udfs_and_repeated_regex_evaluation(
    spark, odd_dir
):
    transcripts_df = read_table(spark, odd_dir, "transcripts")
    chunks_df = chunking.split_into_chunks(transcripts_df)
    cases = [
        (1, chunks_df),
        (2, chunking.split_into_tokens(chunks_df)),
        (
            3,
            enrichment.sentiment_rows(
                chunks_df, inputs.lexicon_annotator(spark, odd_dir)
            ),
        ),
        (
            3,
            enrichment.entity_rows(
                chunks_df, inputs.gazetteer_annotator(spark, odd_dir)
            ),
        ),
        (2, summaries.extract_summaries(transcripts_df)),
    ]
    for expected_regex_calls, result_df in cases:
        plan = get_physical_plan(result_df)
        assert "Exchange" not in plan and "Python" not in plan
        assert plan.count("regexp_extract_all(") == expected_regex_calls


def test_filtering_and_routing_do_not_reparse_json_body(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "ingest_events")
    parsed_once_df = events_df.select(
        parse_json_object(
            F.col("body"), f"{events.PAYLOAD_FIELDS}, isFullText VARIANT"
        ).alias("event")
    )
    records_df = events.topic_records(events_df).filter("topic = 'summary'")
    assert get_physical_plan(records_df).count("from_json(") == get_physical_plan(
        parsed_once_df
    ).count("from_json(")


def test_topic_filter_is_pushed_down(spark, odd_dir):
    decoded_df = events.decode_topic(
        read_table(spark, odd_dir, "topic_records"), "summary"
    )
    assert "EqualTo(topic,summary)" in get_physical_plan(decoded_df)


@pytest.mark.parametrize("by", [(), ["doc_id"]])
def test_dashboard_scans_each_table_at_most_twice_with_pushdown_and_column_pruning(
    spark, odd_dir, configure, monkeypatch, by
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    monkeypatch.setattr(
        panels,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    plans.append(
        get_physical_plan(panels.build_dashboard(*read_indexes(spark, odd_dir), by=by))
    )
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert all(1 <= sum(name in scan for scan in scans) <= 2 for name in INDEX_TABLES)
    time_filtered_scans = [scan for scan in scans if "summary_index" not in scan]
    assert all(
        "GreaterThanOrEqual(ts," in scan and "text:" not in scan
        for scan in time_filtered_scans
    )


@pytest.mark.parametrize("at_a_time", [25, 1000])
def test_audio_is_never_shuffled(spark, odd_dir, configure, at_a_time):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    requests_df = read_table(spark, odd_dir, "video_requests")
    joined_df = submission.join_audio(
        requests_df, requests_df.select("doc_id", "audio"), at_a_time
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\(\d+\) \w*Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "audio#" in columns for columns in exchange_inputs
    )
    assert joined_df.count() == requests_df.count()


def test_page_rank_iteration_does_not_shuffle_edges(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graphs, "ARCS_PER_SLICE", 100)
    star_edges_df = spark.range(1, 1001).selectExpr("0L AS a", "id AS b", "1 AS weight")
    graph_df = graphs.partition_graph(star_edges_df)
    state_df = checkpoint(
        graph_df.filter("weight IS NULL").selectExpr(
            "node", "n_links", "1.0 AS flow", "1.0 AS previous"
        )
    )
    plan_above_cache = get_final_plan(
        graphs.with_neighbour_flows(graph_df, state_df)
    ).partition("InMemoryTableScan")[0]
    assert "ShuffledHashJoin" in plan_above_cache and "Exchange" not in plan_above_cache
    assert (
        graph_df.groupBy("neighbour", "slice").count().agg(F.max("count")).first()[0]
        < 150
    )
    assert graphs.page_rank(star_edges_df).filter(
        "node = 0"
    ).first().rank == pytest.approx(0.85 / 1.85, rel=0.01)


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        dashboard.top_tags(spark, odd_dir)
    )
    assert "10, Partial" in get_physical_plan(dashboard.video_top_tags(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_panels,
        dashboard.search_chunks,
        mood.sentiment_arc,
        tags.tag_cooccurrence,
        tags.video_distinctive_tags,
    ],
)
def test_totals_are_computed_without_cross_join(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
