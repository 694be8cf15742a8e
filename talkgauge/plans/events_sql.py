"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.events`."""

from talkgauge.plans.shared_sql import WITH_CHUNKS, chunks_sql, utc

_ISO_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"


def _json_int_sql(field: str) -> str:
    return f"""CASE WHEN json_type(event, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(event ->> '$.{field}' AS INT) END"""


def _decode_json_sql(table: str, body_expr: str) -> str:
    return rf"""(
        SELECT *, event ->> '$."@timestamp"' AS stamp, {_json_int_sql("id")} AS chunk_no,
            {_json_int_sql("isFullText")} AS flag, event ->> '$.message' AS text,
            CASE WHEN regexp_full_match(stamp, '{_ISO_DATETIME_PATTERN}') THEN try_cast(stamp AS TIMESTAMP)
                 WHEN regexp_full_match(stamp, '{_ISO_DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)')
                 THEN {utc("try_cast(stamp AS TIMESTAMPTZ)")} END AS ts
        FROM (SELECT *, CASE WHEN try(json_type(raw)) = 'OBJECT' THEN raw END AS event
              FROM (SELECT *, {body_expr} AS raw FROM {table})))"""


DECODED_RECORDS = _decode_json_sql("topic_records", "try(decode(payload))")
DECODED_CALLS = _decode_json_sql("ingest_events", "body")
ROUTED_EVENTS = f"""(
    SELECT event_id,
        unnest(CASE WHEN flag = 0 THEN ['sentiment', 'entities'] ELSE ['summary'] END) AS topic,
        doc_id, coalesce(ts, {utc("received_at")}) AS ts, chunk_no, text
    FROM {DECODED_CALLS} WHERE text <> '')"""
_DELIVERED_CHUNKS = f"""(
    SELECT topic, doc_id, chunk_no FROM {DECODED_RECORDS}
    WHERE topic IN ('sentiment', 'entities') AND doc_id IS NOT NULL AND chunk_no IS NOT NULL)"""

FULL_TEXT_EVENTS = """
SELECT doc_id, NULL::INT AS id, text AS message, 1 AS isFullText
FROM transcripts WHERE text IS NOT NULL"""

CHUNK_EVENTS = f"""{WITH_CHUNKS}
SELECT doc_id, chunk_no AS id, text AS message, 0 AS isFullText FROM chunks"""

PRODUCE_TRANSCRIPT_EVENTS = f"""
SELECT doc_id, isFullText AS is_full_text, id AS chunk_no, message
FROM (({FULL_TEXT_EVENTS}) UNION ALL ({CHUNK_EVENTS}))"""

DROP_MISSING_MESSAGE = (
    f"SELECT event_id, doc_id, text AS message FROM {DECODED_CALLS} WHERE text <> ''"
)

ROUTE_TOPICS = f"SELECT event_id, topic FROM {ROUTED_EVENTS}"

INGEST_QUALITY_REPORT = f"""
SELECT {utc("received_at")}::DATE AS ingest_day,
    CASE WHEN coalesce(body, '') = '' THEN 'no_body'
         WHEN event IS NULL THEN 'not_object'
         WHEN coalesce(text, '') = '' THEN 'no_message'
         WHEN flag = 0 AND chunk_no IS NOT NULL THEN 'chunk'
         WHEN flag = 0 THEN 'chunk_without_id'
         WHEN flag = 1 THEN 'full_text'
         ELSE 'unflagged' END AS outcome,
    count(*) AS n_events, count(DISTINCT doc_id) AS n_videos
FROM {DECODED_CALLS} GROUP BY ALL"""

PAYLOAD_TO_STRING = (
    "SELECT topic, log_offset, try(decode(payload)) AS value FROM topic_records"
)

JSON_DECODE = f"SELECT topic, log_offset, stamp, chunk_no AS id, text AS message FROM {DECODED_RECORDS}"

PARSE_TIMESTAMP = f"SELECT topic, log_offset, stamp, ts FROM {DECODED_RECORDS}"

DECODE_TOPIC_RECORDS = f"""
SELECT topic, log_offset, doc_id, ts, CASE WHEN topic <> 'summary' THEN chunk_no END AS chunk_no,
    text, event IS NULL AS malformed
FROM {DECODED_RECORDS}"""

CHUNK_GAPS = f"""
SELECT topic, doc_id, previous + 1 AS first_missing, chunk_no - 1 AS last_missing,
    chunk_no::BIGINT - previous - 1 AS n_missing
FROM (SELECT *, lag(chunk_no, 1, -1) OVER (PARTITION BY topic, doc_id ORDER BY chunk_no) AS previous
      FROM {_DELIVERED_CHUNKS} WHERE chunk_no >= 0)
WHERE n_missing > 0"""

RESEND_MISSING_CHUNKS = f"""
WITH full_texts AS (
    SELECT doc_id, arg_min(text, log_offset) AS text FROM {DECODED_RECORDS}
    WHERE topic = 'summary' AND doc_id IS NOT NULL AND json_type(event, '$.message') = 'VARCHAR'
    GROUP BY doc_id)
SELECT * FROM (
    SELECT unnest(['sentiment', 'entities']) AS topic, doc_id, chunk_no, text AS message
    FROM {chunks_sql("full_texts")})
ANTI JOIN {_DELIVERED_CHUNKS} USING (topic, doc_id, chunk_no)"""

RECONCILE_CHUNK_TOPICS = f"""
SELECT doc_id, chunk_no, count(*) FILTER (topic = 'sentiment') AS n_sentiment,
    count(*) FILTER (topic = 'entities') AS n_entities,
    CASE WHEN n_entities = 0 THEN 'only_sentiment' WHEN n_sentiment = 0 THEN 'only_entities'
         ELSE 'uneven' END AS finding
FROM {_DELIVERED_CHUNKS} GROUP BY doc_id, chunk_no HAVING n_sentiment <> n_entities"""
