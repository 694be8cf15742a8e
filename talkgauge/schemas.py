"""DDL schemas for the tables that the library reads and writes.

``doc_id`` identifies a requested video. ``chunk_no`` is the zero-based position of a chunk in its
video and is the x-axis of every timeline. ``ts`` is the time at which the event was ingested.
"""

VIDEO_REQUESTS = (
    "doc_id BIGINT, requested_at TIMESTAMP, user_input STRING, model_size STRING, "
    "audio_path STRING, audio BINARY"
)
TRANSCRIPTS = "doc_id BIGINT, transcribed_at TIMESTAMP, text STRING"
DOCUMENTS = "doc_id BIGINT, text STRING"

LANDED_EVENTS = "doc_id BIGINT, id INT, message STRING, isFullText INT"
INGEST_EVENTS = "event_id BIGINT, doc_id BIGINT, received_at TIMESTAMP, body STRING"
# The topic column comes last to match Spark's column order when the log is partitioned by topic.
TOPIC_RECORDS = "log_offset BIGINT, doc_id BIGINT, appended_at TIMESTAMP, payload BINARY, topic STRING"
SUMMARY_REPLIES = "reply_id BIGINT, doc_id BIGINT, received_at TIMESTAMP, http_status INT, body STRING"
SERVICE_LOG = (
    "line_id BIGINT, doc_id BIGINT, logged_at TIMESTAMP, service STRING, outcome STRING"
)

SENTIMENT_RESULTS = (
    "doc_id BIGINT, ts TIMESTAMP, chunk_no INT, text STRING, result ARRAY<STRING>"
)
ENTITY_RESULTS = (
    "doc_id BIGINT, ts TIMESTAMP, chunk_no INT, text STRING, entities STRING"
)
SUMMARY_RESULTS = "doc_id BIGINT, ts TIMESTAMP, summary STRING"

ANNOTATED_CHUNKS = (
    "chunk_id BIGINT, doc_id BIGINT, text STRING, "
    "tokens ARRAY<STRUCT<begin_at: INT, end_at: INT, sentence_no: INT, tag: STRING>>"
)
SENTIMENT_LEXICON = "term STRING, weight INT"
ENTITY_GAZETTEER = "term STRING, entity_type STRING"
WORD_VECTORS = "term STRING, embedding ARRAY<FLOAT>"

TABLES = {
    "video_requests": VIDEO_REQUESTS,
    "transcripts": TRANSCRIPTS,
    "documents": DOCUMENTS,
    "ingest_events": INGEST_EVENTS,
    "topic_records": TOPIC_RECORDS,
    "summary_replies": SUMMARY_REPLIES,
    "service_log": SERVICE_LOG,
    "sentiment_index": SENTIMENT_RESULTS,
    "entity_index": ENTITY_RESULTS,
    "summary_index": SUMMARY_RESULTS,
    "annotated_chunks": ANNOTATED_CHUNKS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "entity_gazetteer": ENTITY_GAZETTEER,
    "word_vectors": WORD_VECTORS,
}
