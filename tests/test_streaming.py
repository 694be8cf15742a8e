"""Tests that streaming jobs match the batch results across micro-batches, restarts and crashes."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from talkgauge import schemas
from talkgauge.models import annotators, summarizers
from talkgauge.models.chat_services import ReplayService
from talkgauge.operators.dictionary import TermDictionary
from talkgauge.plans import inputs
from talkgauge.plans import streams_sql as sql
from talkgauge.sources import files
from talkgauge.sources.result_store import INDEX_TABLES
from talkgauge.sources.stores import AppendTable, Storage
from talkgauge.sources.tables import read_table, stream_table
from talkgauge.sources.topics import FolderTopics
from talkgauge.streaming import live_panels, log_tables, result_tables, services
from talkgauge.streaming.application import Application
from talkgauge.streaming.replay import split_into_batches, replay
from talkgauge.streaming.runs import Run, Sink
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    run_sql,
    table,
)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    batch_id = max(
        (int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")), default=None
    )
    if batch_id is not None:
        (checkpoint_dir / "commits" / str(batch_id)).unlink()
        (checkpoint_dir / "commits" / f".{batch_id}.crc").unlink()


def replay_with_crashes(tables, tmp_path: Path, start_query) -> None:
    def restart_query(*streams):
        delete_last_commit(tmp_path / "progress")
        return start_query(Run(str(tmp_path / "progress")), *streams)

    replay(tables, str(tmp_path / "feeds"), restart_query, 3)


@pytest.mark.parametrize(
    "kind, sources, statement",
    [
        (
            result_tables.HourlySentiment,
            ["sentiment_index"],
            sql.STREAM_HOURLY_SENTIMENT,
        ),
        (result_tables.TrendingTags, ["entity_index"], sql.STREAM_TRENDING_TAGS),
        (result_tables.LatestSummaries, ["summary_index"], sql.STREAM_LATEST_SUMMARIES),
        (
            result_tables.NegativeMentions,
            ["entity_index", "sentiment_index"],
            sql.STREAM_NEGATIVE_MENTIONS,
        ),
        (live_panels.VideoPanels, INDEX_TABLES, sql.STREAM_DASHBOARD_REFRESH),
        (live_panels.PooledPanels, INDEX_TABLES, sql.STREAM_POOLED_DASHBOARD),
        (log_tables.IngestSessions, ["ingest_events"], sql.STREAM_INGEST_SESSIONS),
        (log_tables.VideoCompletion, ["topic_records"], sql.STREAM_VIDEO_COMPLETION),
    ],
    ids=[
        "hourly",
        "trending",
        "latest",
        "negative",
        "panels",
        "pooled",
        "sessions",
        "completion",
    ],
)
def test_live_tables_recover_from_crashes(
    spark, odd_dir, tmp_path, kind, sources, statement
):
    live_table = kind(spark, str(tmp_path / "table"))
    replay_with_crashes(
        [read_table(spark, odd_dir, name) for name in sources],
        tmp_path,
        live_table.start,
    )
    assert_matches_sql(live_table.read(), odd_dir, statement)


def test_redeliveries_are_deduplicated_across_restarts(spark, odd_dir, tmp_path):
    live_table = log_tables.FirstDeliveries(spark, f"{tmp_path}/log")
    records = read_table(spark, odd_dir, "topic_records")
    replay_with_crashes([records], tmp_path, live_table.start)
    expected = run_sql(odd_dir, sql.STREAM_DROP_REDELIVERIES).select(
        list(live_table.EVENT)
    )
    assert_same_rows(live_table.read().select(*live_table.EVENT), expected)
    passthrough_cols = ["topic", "log_offset", "payload"]
    assert (
        live_table.read()
        .select(passthrough_cols)
        .exceptAll(records.select(passthrough_cols))
        .count()
        == 0
    )


def test_crash_between_table_writes_in_one_batch_loses_no_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    live_table = log_tables.VideoCompletion(spark, str(tmp_path))
    run = Run(f"{tmp_path}/progress")
    records = stream_table(spark, odd_dir, "topic_records")
    original_publish = files.publish

    def fail_on_status_write(session, folder, write):
        if "/status/" in folder:
            raise OSError("made-up crash")
        return original_publish(session, folder, write)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(files, "publish", fail_on_status_write)
        live_table.start(run, records).awaitTermination()
    live_table.start(run, records).awaitTermination()
    assert_matches_sql(live_table.read(), odd_dir, sql.STREAM_VIDEO_COMPLETION)


def joined_lexicon(spark, data_dir):
    return annotators.sentiment_annotator(
        TermDictionary(read_table(spark, data_dir, "sentiment_lexicon"), 1)
    )


def recorded_replies(spark, data_dir):
    return summarizers.HostedSummarizer(
        ReplayService(read_table(spark, data_dir, "summary_replies"))
    )


@pytest.mark.parametrize(
    "service, model, statement",
    [
        (
            services.start_sentiment_service,
            inputs.lexicon_annotator,
            sql.STREAM_SENTIMENT,
        ),
        (services.start_sentiment_service, joined_lexicon, sql.STREAM_SENTIMENT),
        (
            services.start_entity_service,
            inputs.gazetteer_annotator,
            sql.STREAM_ENTITIES,
        ),
        (services.start_summary_service, recorded_replies, sql.STREAM_SUMMARIES),
    ],
    ids=["sentiment", "large lexicon", "entities", "summaries"],
)
def test_services_recover_from_crashes(
    spark, odd_dir, tmp_path, service, model, statement
):
    sink = Sink(f"{tmp_path}/rows")
    loaded_model = model(spark, odd_dir)
    records = read_table(spark, odd_dir, "topic_records")
    replay_with_crashes(
        [records],
        tmp_path,
        lambda run, stream: service(stream, loaded_model, sink, run),
    )
    expected = run_sql(odd_dir, statement)
    assert_same_rows(
        spark.read.parquet(sink.target).select(expected.column_names), expected
    )


def test_restart_loads_saved_model_without_retraining(spark, odd_dir, tmp_path):
    records = stream_table(spark, odd_dir, "topic_records")
    sink = Sink(f"{tmp_path}/rows")
    labels = read_table(spark, odd_dir, "sentiment_index")
    for training_df in (labels, labels.filter("raise_error('trained again') IS NULL")):
        service_args = (
            records,
            training_df,
            f"{tmp_path}/model",
            sink,
            Run(f"{tmp_path}/progress"),
        )
        services.start_learned_sentiment_service(*service_args).awaitTermination()
    assert spark.read.parquet(sink.target).count() == len(
        run_sql(odd_dir, sql.STREAM_SENTIMENT)
    )


def test_service_resumes_into_same_sink_after_lexicon_exceeds_inline_limit(
    spark, odd_dir, tmp_path
):
    sink = Sink(f"{tmp_path}/rows")
    run = Run(f"{tmp_path}/progress")
    models = iter(
        [inputs.lexicon_annotator(spark, odd_dir), joined_lexicon(spark, odd_dir)]
    )

    def start_query(records):
        return services.start_sentiment_service(records, next(models), sink, run)

    replay(
        [read_table(spark, odd_dir, "topic_records")], f"{tmp_path}/feeds", start_query
    )
    assert_matches_sql(
        AppendTable(spark, sink.target, services.SENTIMENT_OUTPUT_SCHEMA).read(),
        odd_dir,
        sql.STREAM_SENTIMENT,
    )


def test_archive_writes_each_record_exactly_once_and_unchanged(
    spark, odd_dir, tmp_path
):
    archive = FolderTopics(f"{tmp_path}/archive")
    records = read_table(spark, odd_dir, "topic_records")
    replay_with_crashes(
        [records],
        tmp_path,
        lambda run, stream: log_tables.start_archive(stream, archive, run),
    )
    assert_same_rows(archive.read(spark), records)


def test_restart_reads_only_new_records(spark, odd_dir, tmp_path):
    archive = FolderTopics(f"{tmp_path}/archive")
    run = Run(f"{tmp_path}/progress")
    records = read_table(spark, odd_dir, "topic_records")
    queries = []

    def start_query(stream):
        queries.append(log_tables.start_archive(stream, archive, run))
        return queries[-1]

    replay([records], f"{tmp_path}/feeds", start_query)
    input_row_counts = [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries
    ]
    assert input_row_counts == [
        batch_df.count() for batch_df in split_into_batches(records)
    ]


def test_application_resumes_all_services(spark, odd_dir, tmp_path):
    models = inputs.lexicon_annotator(spark, odd_dir), inputs.gazetteer_annotator(
        spark, odd_dir
    )
    application = Application(
        spark, str(tmp_path), *models, summarizers.ExtractiveSummarizer()
    )
    source_table = AppendTable(spark, f"{tmp_path}/calls", schemas.INGEST_EVENTS)
    for batch_id, batch_df in enumerate(
        split_into_batches(read_table(spark, odd_dir, "ingest_events"))
    ):
        for checkpoint_dir in tmp_path.glob("progress/*"):
            delete_last_commit(checkpoint_dir)
        source_table.append(batch_df, str(batch_id))
        application.run(source_table.stream())
    assert len(list(tmp_path.glob("progress/*"))) == 4
    assert_matches_sql(application.report(), odd_dir, sql.STREAM_EVENTS_TO_RESULTS)


def test_running_service_consumes_initially_empty_topic(spark, odd_dir, tmp_path):
    topics = FolderTopics(f"{tmp_path}/topics")
    sink = Sink(f"{tmp_path}/rows", Storage("json"))
    run = Run(f"{tmp_path}/progress", every="100 milliseconds")
    source_table = AppendTable(spark, f"{tmp_path}/calls", schemas.INGEST_EVENTS)
    annotator = inputs.lexicon_annotator(spark, odd_dir)
    records = topics.stream(spark, "sentiment")
    sentiment_query = services.start_sentiment_service(
        records, annotator, sink, run.part("sentiment")
    )
    intake_query = services.start_intake(
        source_table.stream(), topics, run.part("intake")
    )
    try:
        for i, message in enumerate(["good", "bad"]):
            body = json.dumps({"id": i, "message": message, "isFullText": 0})
            source_table.append(
                table(spark, schemas.INGEST_EVENTS, [(i, 1, make_timestamp(), body)]),
                message,
            )
            intake_query.processAllAvailable()
            sentiment_query.processAllAvailable()
    finally:
        intake_query.stop()
        sentiment_query.stop()
    actual = spark.read.json(sink.target).select("chunk_no", "result")
    assert_same_rows(actual, [(0, ["positive"]), (1, ["negative"])])


def test_late_event_merges_two_existing_sessions(spark, tmp_path):
    sessions = log_tables.IngestSessions(spark, str(tmp_path))
    make_events = partial(table, spark, schemas.INGEST_EVENTS)
    sessions.update(
        sessions.prepare(
            make_events(
                [
                    (1, 7, make_timestamp(), "a"),
                    (2, 7, make_timestamp(seconds=60), None),
                ]
            )
        ),
        "early",
    )
    assert sessions.read().count() == 2
    sessions.update(
        sessions.prepare(make_events([(3, 7, make_timestamp(seconds=30), "🙂🙂")])),
        "late",
    )
    assert_same_rows(
        sessions.read(), [(7, make_timestamp(), make_timestamp(seconds=60), 3, 3)]
    )


def test_summary_service_requires_summarizer(spark, odd_dir, tmp_path):
    records = stream_table(spark, odd_dir, "topic_records")
    with pytest.raises(ValueError, match="summarizer"):
        services.start_summary_service(
            records, None, Sink(f"{tmp_path}/rows"), Run(f"{tmp_path}/p")
        )
