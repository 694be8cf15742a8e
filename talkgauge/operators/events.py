"""Build events from transcripts, ingest them, route them to topics and decode the topic records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import text as T
from talkgauge.functions.payloads import (
    json_integer,
    parse_json_object,
    to_json_object,
    decode_utf8,
)
from talkgauge.functions.times import iso_timestamp
from talkgauge.operators.chunking import explode_text
from talkgauge.operators.frames import with_pushdown_barrier

SENTIMENT_TOPIC, ENTITIES_TOPIC = CHUNK_TOPICS = ("sentiment", "entities")
SUMMARY_TOPIC = "summary"
TOPICS = (*CHUNK_TOPICS, SUMMARY_TOPIC)

DROPPED_OUTCOMES = ("no_body", "not_object", "no_message")

PAYLOAD_FIELDS = "`@timestamp` STRING, id VARIANT, message STRING"


def full_text_events(transcripts: DataFrame) -> DataFrame:
    """Return one event per non-null transcript, with the text unchanged and a null ``id``."""
    return transcripts.filter(F.col("text").isNotNull()).select(
        "doc_id",
        F.lit(None).cast("int").alias("id"),
        F.col("text").alias("message"),
        F.lit(1).alias("isFullText"),
    )


def chunk_events(transcripts: DataFrame, max_words: int = T.CHUNK_WORDS) -> DataFrame:
    """Return one event per chunk, with the chunk index as ``id``."""
    texts = transcripts.select("doc_id", "text")
    events = explode_text(texts, T.chunks(F.col("text"), max_words), "id", "message")
    return events.withColumn("isFullText", F.lit(0))


def transcript_events(
    transcripts: DataFrame, max_words: int = T.CHUNK_WORDS
) -> DataFrame:
    """Return each non-null transcript's full-text event followed by its chunk events, in a single scan."""
    text, position = F.col("text"), F.col("place")
    texts = transcripts.select("doc_id", text).filter(text.isNotNull())
    messages = explode_text(
        texts, F.concat(F.array(text), T.chunks(text, max_words)), "place", "message"
    )
    return messages.select(
        "doc_id",
        F.when(position > 0, position - 1).alias("id"),
        "message",
        (position == 0).cast("int").alias("isFullText"),
    )


def event_body() -> Column:
    """Serialize an event as the JSON body of an intake request."""
    return to_json_object("id", "message", "isFullText")


def parse_events(requests: DataFrame) -> DataFrame:
    """Parse intake requests, adding ``is_object``, ``ts``, ``chunk_no``, ``message`` and ``flag``.

    ``ts`` is the event's ``@timestamp`` if valid, otherwise the request's ``received_at``. Fields
    that are missing or have the wrong type are null.
    """
    parsed = parse_json_object(F.col("body"), f"{PAYLOAD_FIELDS}, isFullText VARIANT")
    event = F.col("event")
    return with_pushdown_barrier(requests, "event", parsed).select(
        *requests.columns,
        event.isNotNull().alias("is_object"),
        F.coalesce(iso_timestamp(event["@timestamp"]), "received_at").alias("ts"),
        json_integer(event["id"]).alias("chunk_no"),
        event["message"].alias("message"),
        json_integer(event["isFullText"]).alias("flag"),
    )


def drop_empty_messages(events: DataFrame) -> DataFrame:
    """Drop parsed events whose message is missing, null or empty, such as health checks."""
    return events.filter(F.col("message") != "")


def route_events(events: DataFrame) -> DataFrame:
    """Add ``topic``, fanning chunks out to both chunk topics and routing the rest to the summary topic."""
    topics = F.when(F.col("flag") == 0, F.lit(list(CHUNK_TOPICS))).otherwise(
        F.lit([SUMMARY_TOPIC])
    )
    return events.withColumn("topic", F.explode(topics))


def topic_records(requests: DataFrame) -> DataFrame:
    """Parse, filter and route intake requests into topic records, using ``event_id`` as the log offset."""
    payload = to_json_object(
        F.col("ts").alias("@timestamp"),
        F.col("chunk_no").alias("id"),
        "message",
        F.col("flag").alias("isFullText"),
    )
    valid_events = drop_empty_messages(parse_events(requests)).withColumn(
        "payload", payload.cast("binary")
    )
    return route_events(valid_events).select(
        F.col("event_id").alias("log_offset"),
        "doc_id",
        F.col("received_at").alias("appended_at"),
        "payload",
        "topic",
    )


def with_intake_outcome(requests: DataFrame) -> DataFrame:
    """Add ``outcome``: the drop reason for a rejected request, or the event type for an accepted one."""
    is_chunk = F.col("flag") == 0
    outcome = (
        F.when(F.coalesce("body", F.lit("")) == "", "no_body")
        .when(~F.col("is_object"), "not_object")
        .when(F.coalesce("message", F.lit("")) == "", "no_message")
        .when(is_chunk & F.col("chunk_no").isNotNull(), "chunk")
        .when(is_chunk, "chunk_without_id")
        .when(F.col("flag") == 1, "full_text")
        .otherwise("unflagged")
    )
    return parse_events(requests).select(*requests.columns, outcome.alias("outcome"))


def parse_payload(records: DataFrame, schema: str) -> DataFrame:
    """Add ``event``: the payload parsed with ``schema``, or null if it is not a valid UTF-8 JSON object."""
    return with_pushdown_barrier(
        records, "event", parse_json_object(decode_utf8(F.col("payload")), schema)
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``ts``, ``chunk_no``, ``text`` and ``malformed``. No rows are dropped."""
    event = F.col("event")
    return parse_payload(records, PAYLOAD_FIELDS).select(
        *(name for name in records.columns if name != "payload"),
        iso_timestamp(event["@timestamp"]).alias("ts"),
        json_integer(event["id"]).alias("chunk_no"),
        event["message"].alias("text"),
        event.isNull().alias("malformed"),
    )


def decode_topic(records: DataFrame, topic: str) -> DataFrame:
    """Decode one topic's records into ``log_offset``, ``doc_id``, ``ts``, ``chunk_no`` and ``text``."""
    decoded = decode_records(records.filter(F.col("topic") == topic))
    return decoded.select("log_offset", "doc_id", "ts", "chunk_no", "text")
