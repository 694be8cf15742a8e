"""Queries for producing, ingesting, routing and decoding transcript events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.functions.payloads import json_integer, decode_utf8
from talkgauge.functions.times import iso_timestamp
from talkgauge.jobs.upkeep import audit_intake
from talkgauge.operators import delivery, events
from talkgauge.plans.inputs import read_texts
from talkgauge.sources import landing
from talkgauge.sources.tables import read_table
from talkgauge.sources.workspace import new_work_folder_path


def _read_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_events", spread_by="event_id")


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records", spread_by="log_offset")


def full_text_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one full-text event per transcript."""
    return events.full_text_events(read_table(spark, data_dir, "transcripts"))


def chunk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one numbered event per transcript chunk."""
    return events.chunk_events(read_texts(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every transcript event to a JSON body."""
    events_df = events.transcript_events(read_texts(spark, data_dir))
    return events_df.select("doc_id", "id", events.event_body().alias("body"))


def produce_transcript_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every transcript's events to a landing directory as JSON, and read them back."""
    landing_dir = new_work_folder_path(spark, "landing")
    landing.land_events(
        events.transcript_events(read_texts(spark, data_dir)),
        landing_dir,
        "transcripts",
    )
    return landing.read_events(spark, landing_dir).select(
        "doc_id",
        F.col("isFullText").alias("is_full_text"),
        F.col("id").alias("chunk_no"),
        "message",
    )


def drop_missing_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest events that have a non-empty message."""
    valid_df = events.drop_empty_messages(
        events.parse_events(_read_ingest_events(spark, data_dir))
    )
    return valid_df.select("event_id", "doc_id", "message")


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topics of each ingest event that has a non-empty message."""
    valid_df = events.drop_empty_messages(
        events.parse_events(_read_ingest_events(spark, data_dir))
    )
    return events.route_events(valid_df).select("event_id", "topic")


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingest events by day and outcome, and quarantine the rejected ones."""
    return audit_intake(
        _read_ingest_events(spark, data_dir),
        new_work_folder_path(spark, "quarantine"),
        "ingest_events",
    )


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's payload to a string, or null if it is not valid UTF-8."""
    records_df = read_table(spark, data_dir, "topic_records")
    return records_df.select(
        "topic", "log_offset", decode_utf8(F.col("payload")).alias("value")
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declared fields of each record's payload; missing or mistyped fields are null."""
    event = F.col("event")
    return events.parse_payload(
        _read_topic_records(spark, data_dir), events.PAYLOAD_FIELDS
    ).select(
        "topic",
        "log_offset",
        event["@timestamp"].alias("stamp"),
        json_integer(event["id"]).alias("id"),
        event["message"].alias("message"),
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw ``@timestamp`` and its parsed value, which is null unless ISO 8601."""
    ts = iso_timestamp(F.col("stamp")).alias("ts")
    return json_decode(spark, data_dir).select("topic", "log_offset", "stamp", ts)


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the records of all topics into typed rows, keeping and flagging malformed ones."""
    chunk_no = F.when(F.col("topic") != events.SUMMARY_TOPIC, F.col("chunk_no")).alias(
        "chunk_no"
    )
    decoded_df = events.decode_records(_read_topic_records(spark, data_dir))
    return decoded_df.select(
        "topic", "log_offset", "doc_id", "ts", chunk_no, "text", "malformed"
    )


def chunk_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of chunk numbers missing from each topic, so that they can be resent."""
    return delivery.missing_stretches(_read_topic_records(spark, data_dir))


def resend_missing_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the text of every chunk missing from a topic, to avoid transcribing videos again."""
    return delivery.chunks_to_resend(_read_topic_records(spark, data_dir))


def reconcile_chunk_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks whose delivery counts differ between the sentiment and entities topics."""
    return delivery.find_topic_count_mismatches(_read_topic_records(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingest-to-topic latency, and count the events that take over 30 seconds."""
    return delivery.delivery_lag(_read_topic_records(spark, data_dir))
