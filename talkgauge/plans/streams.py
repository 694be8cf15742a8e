"""Streaming jobs that run over the tables in a data directory until all available input is processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.models.chat_services import ReplayService
from talkgauge.models.summarizers import (
    ExtractiveSummarizer,
    HostedSummarizer,
    Summarizer,
)
from talkgauge.operators import delivery, events
from talkgauge.plans import inputs
from talkgauge.sources.result_store import ResultStore, read_indexes
from talkgauge.sources.stores import AppendTable, Storage
from talkgauge.sources.tables import read_table, stream_table
from talkgauge.sources.topics import FolderTopics
from talkgauge.sources.workspace import new_work_folder_path
from talkgauge.streaming import log_tables, result_tables, services
from talkgauge.streaming.application import (
    Application,
    Models,
    compute_dashboard_from_topics,
)
from talkgauge.streaming.live import LiveTable
from talkgauge.streaming.live_panels import PooledPanels, VideoPanels
from talkgauge.streaming.replay import replay
from talkgauge.streaming.runs import Run, Sink


def _stream_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records", spread_by="log_offset")


def _stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ingest_events", spread_by="event_id")


def _new_run(spark: SparkSession, purpose: str) -> tuple[str, Run]:
    work_dir = new_work_folder_path(spark, purpose)
    return f"{work_dir}/output", Run(f"{work_dir}/progress")


def _run_to_table(kind: type[LiveTable], *streams: DataFrame) -> DataFrame:
    spark = streams[0].sparkSession
    output_path, run = _new_run(spark, kind.__name__)
    table = kind(spark, output_path)
    table.start(run, *streams).awaitTermination()
    return table.read()


def _run_append_stream(
    stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    output_path, run = _new_run(stream.sparkSession, "appended")
    transformed = transform(stream)
    run.start(
        transformed.writeStream.format("parquet").option("path", output_path)
    ).awaitTermination()
    return stream.sparkSession.read.schema(transformed.schema).parquet(output_path)


def event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and timestamp every ingest event on arrival, without filtering."""
    output_columns = ["event_id", "doc_id", "ts", "chunk_no", "message", "flag"]
    return _run_append_stream(
        _stream_ingest_events(spark, data_dir),
        lambda df: events.parse_events(df).select(output_columns),
    )


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entities topic from the earliest offset and store the decoded records."""
    decode = partial(events.decode_topic, topic=events.ENTITIES_TOPIC)
    return _run_append_stream(_stream_topic_records(spark, data_dir), decode)


def stream_ingest_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp incoming events, drop empty ones, publish the rest to topics and read them back."""
    output_path, run = _new_run(spark, "intake")
    topics = FolderTopics(output_path)
    services.start_intake(
        _stream_ingest_events(spark, data_dir), topics, run
    ).awaitTermination()
    return events.decode_records(topics.read(spark)).select(
        F.col("log_offset").alias("event_id"),
        "topic",
        "doc_id",
        "ts",
        "chunk_no",
        F.col("text").alias("message"),
    )


def stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment service, appending one labelled row per chunk in the sentiment topic."""
    output_path, run = _new_run(spark, "sentiment-service")
    records = _stream_topic_records(spark, data_dir)
    annotator = inputs.lexicon_annotator(spark, data_dir)
    services.start_sentiment_service(
        records, annotator, Sink(output_path), run
    ).awaitTermination()
    return AppendTable(spark, output_path, services.SENTIMENT_OUTPUT_SCHEMA).read()


def stream_learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment service with a classifier trained on the stored labels."""
    output_path, run = _new_run(spark, "learned-sentiment-service")
    records = _stream_topic_records(spark, data_dir)
    training_data = read_table(spark, data_dir, "sentiment_index")
    model_path = new_work_folder_path(spark, "sentiment-model")
    services.start_learned_sentiment_service(
        records, training_data, model_path, Sink(output_path), run
    ).awaitTermination()
    predictions = AppendTable(
        spark, output_path, services.SENTIMENT_OUTPUT_SCHEMA
    ).read()
    return predictions.select(
        "log_offset", "doc_id", "text", F.get("result", 0).alias("predicted")
    )


def stream_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entity service, appending one row per mention in the chunks of the entities topic."""
    output_path, run = _new_run(spark, "entity-service")
    annotator = inputs.reloaded_gazetteer_annotator(spark, data_dir)
    records = _stream_topic_records(spark, data_dir)
    services.start_entity_service(
        records, annotator, Sink(output_path), run
    ).awaitTermination()
    return AppendTable(spark, output_path, services.ENTITY_OUTPUT_SCHEMA).read()


def _run_summary_service(
    spark: SparkSession, data_dir: str, summarizer: Summarizer
) -> DataFrame:
    output_path, run = _new_run(spark, "summary-service")
    records = _stream_topic_records(spark, data_dir)
    services.start_summary_service(
        records, summarizer, Sink(output_path), run
    ).awaitTermination()
    return (
        AppendTable(spark, output_path, services.SUMMARY_OUTPUT_SCHEMA)
        .read()
        .drop("transcript_chars")
    )


def _recorded_summarizer(spark: SparkSession, data_dir: str) -> Summarizer:
    return HostedSummarizer(
        ReplayService(read_table(spark, data_dir, "summary_replies"))
    )


def stream_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary service, replaying logged responses instead of calling the hosted model."""
    return _run_summary_service(spark, data_dir, _recorded_summarizer(spark, data_dir))


def stream_extractive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary service without a hosted model, extracting a summary from each incoming transcript."""
    return _run_summary_service(spark, data_dir, ExtractiveSummarizer())


def stream_events_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application end to end, from ingest events to one report per video."""
    application = Application(
        spark,
        new_work_folder_path(spark, "application"),
        inputs.lexicon_annotator(spark, data_dir),
        inputs.gazetteer_annotator(spark, data_dir),
        ExtractiveSummarizer(),
    )
    application.run(_stream_ingest_events(spark, data_dir))
    return application.report()


def stream_resume_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topics across restarts, with new records between runs, and return archive statistics."""
    output_path, run = _new_run(spark, "archive")
    archive = FolderTopics(output_path)
    start_query = partial(log_tables.start_archive, archive=archive, run=run)
    replay(
        [read_table(spark, data_dir, "topic_records")],
        new_work_folder_path(spark, "log"),
        start_query,
    )
    return delivery.topic_log_stats(archive.read(spark))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within each topic so that redeliveries are not counted or billed twice."""
    deduplicated = _run_to_table(
        log_tables.FirstDeliveries, stream_table(spark, data_dir, "topic_records")
    )
    n_bytes = F.length("payload").cast("long").alias("n_bytes")
    return deduplicated.select(
        "topic", "doc_id", "payload_sha256", n_bytes, "log_offset"
    )


def stream_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's ingest events: initial sends, resends, late events and broadcast segments."""
    return _run_to_table(
        log_tables.IngestSessions, stream_table(spark, data_dir, "ingest_events")
    )


def stream_video_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether all of a video's chunks have arrived, so that consumers need no fixed delay."""
    return _run_to_table(
        log_tables.VideoCompletion, _stream_topic_records(spark, data_dir)
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of positive, neutral and negative chunks."""
    return _run_to_table(
        result_tables.HourlySentiment, stream_table(spark, data_dir, "sentiment_index")
    )


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten tags per 24-hour window, sliding every six hours, with their counts a day earlier."""
    return _run_to_table(
        result_tables.TrendingTags, stream_table(spark, data_dir, "entity_index")
    )


def stream_latest_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest summary for each video."""
    return _run_to_table(
        result_tables.LatestSummaries, stream_table(spark, data_dir, "summary_index")
    )


def stream_negative_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each tag mentioned in a negative chunk."""
    streams = (
        stream_table(spark, data_dir, table_name)
        for table_name in ("entity_index", "sentiment_index")
    )
    return _run_to_table(result_tables.NegativeMentions, *streams)


def _run_dashboard_refresh(
    kind: type[VideoPanels], spark: SparkSession, data_dir: str
) -> DataFrame:
    output_path, run = _new_run(spark, kind.__name__)
    table = kind(spark, output_path)
    results = [df.drop("text") for df in read_indexes(spark, data_dir)]
    replay(results, new_work_folder_path(spark, "results"), partial(table.start, run))
    return table.read()


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each video's eight dashboard panels as results arrive over several batches."""
    return _run_dashboard_refresh(VideoPanels, spark, data_dir)


def stream_pooled_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the global dashboard over all videos without rereading earlier results."""
    return _run_dashboard_refresh(PooledPanels, spark, data_dir)


def dashboard_from_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the output of the three services to a JSON result store and compute the dashboard from it."""
    models = Models(
        inputs.lexicon_annotator(spark, data_dir),
        inputs.gazetteer_annotator(spark, data_dir),
        _recorded_summarizer(spark, data_dir),
    )
    output_path, run = _new_run(spark, "json-results")
    store = ResultStore(spark, output_path, Storage("json"))
    return compute_dashboard_from_topics(
        lambda topic: _stream_topic_records(spark, data_dir),
        models,
        store,
        run.progress,
    )
