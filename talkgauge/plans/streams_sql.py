"""DuckDB SQL for the final result of each streaming query in :mod:`talkgauge.plans.streams`."""

from talkgauge.plans import shared_sql as S
from talkgauge.plans.annotation_sql import video_counts_sql
from talkgauge.plans.dashboard_sql import DASHBOARD_PANELS, VIDEO_PANELS
from talkgauge.plans.events_sql import DECODED_CALLS, DECODED_RECORDS, ROUTED_EVENTS
from talkgauge.plans.shared_sql import TAGS, WORD, utc
from talkgauge.plans.summaries_sql import LATEST_SUMMARIES, REPLIES, build_summaries_sql


def _topic_records_cte(topic: str) -> str:
    return f"""WITH records AS MATERIALIZED (
        SELECT log_offset, doc_id, ts, chunk_no, text FROM {DECODED_RECORDS} WHERE topic = '{topic}')"""


EVENT_INGEST = f"""
SELECT event_id, doc_id, coalesce(ts, {utc("received_at")}) AS ts, chunk_no, text AS message, flag
FROM {DECODED_CALLS}"""

TOPIC_SOURCE = f"{_topic_records_cte('entities')} SELECT * FROM records"

STREAM_INGEST_AND_ROUTE = f"SELECT * RENAME (text AS message) FROM {ROUTED_EVENTS}"

STREAM_SENTIMENT = f"""{_topic_records_cte("sentiment")}
SELECT log_offset, doc_id, ts, chunk_no, text,
    CASE WHEN regexp_matches(text, '{WORD}') THEN [label] ELSE [] END AS result
FROM {S.scores_sql("records", "log_offset")}"""

STREAM_ENTITIES = f"""{_topic_records_cte("entities")}
SELECT log_offset, mention_no, doc_id, ts, chunk_no, text, tag AS entities
FROM {S.mentions_sql("records", "log_offset")} JOIN records USING (log_offset)"""

STREAM_SUMMARIES = f"""{_topic_records_cte("summary")}
SELECT log_offset, doc_id, ts, CASE WHEN text <> '' THEN content END AS summary
FROM records LEFT JOIN (
    SELECT doc_id, first(content ORDER BY received_at, reply_id) AS content FROM {REPLIES}
    WHERE http_status = 200 AND content IS NOT NULL GROUP BY doc_id) USING (doc_id)"""

STREAM_EXTRACTIVE_SUMMARIES = f"""{_topic_records_cte("summary")}
SELECT log_offset, doc_id, ts, summary
FROM records JOIN {build_summaries_sql("records", "log_offset")} USING (log_offset)"""

STREAM_EVENTS_TO_RESULTS = f"""
WITH routed AS MATERIALIZED {ROUTED_EVENTS},
chunks AS (SELECT * FROM routed WHERE topic = 'sentiment'),
texts AS (SELECT * FROM routed WHERE topic = 'summary'),
scores AS MATERIALIZED (
    SELECT * FROM {S.scores_sql("chunks", "event_id")} WHERE regexp_matches(text, '{WORD}')),
mentions AS MATERIALIZED (
    SELECT doc_id FROM {S.mentions_sql("chunks", "event_id")} JOIN chunks USING (event_id)),
summaries AS (
    SELECT doc_id AS owner, count(*) AS n, first(summary ORDER BY length(text) DESC, event_id) AS summary
    FROM texts JOIN {build_summaries_sql("texts", "event_id")} USING (event_id) GROUP BY doc_id)
SELECT doc_id, (SELECT count(*) FROM chunks WHERE doc_id IS NOT DISTINCT FROM v.doc_id) AS n_chunks,
    {video_counts_sql("v")}, coalesce(n, 0) AS n_summaries, summary
FROM (SELECT DISTINCT doc_id FROM routed) v LEFT JOIN summaries ON owner IS NOT DISTINCT FROM doc_id"""

STREAM_RESUME_TOPICS = f"""
SELECT topic, {utc("appended_at")}::DATE AS append_day, count(*) AS n_records,
    count(DISTINCT log_offset) AS n_offsets, min(log_offset) AS min_offset,
    max(log_offset) AS max_offset, coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
FROM topic_records GROUP BY ALL"""

STREAM_DROP_REDELIVERIES = """
SELECT topic, doc_id, sha256(payload) AS payload_sha256, octet_length(payload) AS n_bytes,
    min(log_offset) AS log_offset
FROM topic_records WHERE payload IS NOT NULL GROUP BY ALL"""

STREAM_INGEST_SESSIONS = f"""
WITH pauses AS (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY doc_id ORDER BY received_at) AS pause
    FROM ingest_events WHERE doc_id IS NOT NULL)
SELECT doc_id, {utc("min(received_at)")} AS started_at, {utc("max(received_at)")} AS ended_at,
    count(*) AS n_events, coalesce(sum(length(body)), 0)::BIGINT AS n_chars
FROM (SELECT *, count(*) FILTER (pause > 30000000)
          OVER (PARTITION BY doc_id ORDER BY received_at) AS session_no
      FROM pauses)
GROUP BY doc_id, session_no"""

STREAM_VIDEO_COMPLETION = f"""
WITH records AS MATERIALIZED (
    SELECT *, json_type(event, '$.message') = 'VARCHAR' AS readable
    FROM {DECODED_RECORDS} WHERE doc_id IS NOT NULL),
expected AS (
    SELECT doc_id, (len(regexp_extract_all(arg_min(text, log_offset), '{WORD}')) + 14) // 15
        AS n_expected
    FROM records WHERE readable AND topic = 'summary' GROUP BY doc_id),
judged AS (
    SELECT *, readable AND chunk_no >= 0 AND coalesce(chunk_no < n_expected, true) AS counts
    FROM records LEFT JOIN expected USING (doc_id))
SELECT doc_id, n_expected,
    count(DISTINCT chunk_no) FILTER (counts AND topic = 'sentiment') AS n_sentiment,
    count(DISTINCT chunk_no) FILTER (counts AND topic = 'entities') AS n_entities,
    CASE WHEN n_expected IS NULL THEN 'unknown'
         WHEN n_sentiment = n_expected AND n_entities = n_expected THEN 'complete'
         ELSE 'partial' END AS status
FROM judged GROUP BY doc_id, n_expected"""

STREAM_HOURLY_SENTIMENT = f"""
SELECT date_trunc('hour', {utc("ts")}) AS hour_start, count(*) AS n_rows, {S.LABEL_COUNTS}
FROM sentiment_index WHERE ts IS NOT NULL GROUP BY ALL"""

STREAM_TRENDING_TAGS = f"""
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, {utc("ts")}) - to_hours(6 * range) AS period_start, tag,
        count(*) AS n
    FROM {TAGS}, range(4) WHERE ts IS NOT NULL GROUP BY ALL)
SELECT own.period_start, own.tag,
    row_number() OVER (PARTITION BY own.period_start ORDER BY own.n DESC, own.tag)::INT AS tag_rank,
    own.n, coalesce(earlier.n, 0) AS n_before
FROM counts own LEFT JOIN counts earlier
    ON earlier.tag = own.tag AND earlier.period_start = own.period_start - INTERVAL 24 HOUR
QUALIFY tag_rank <= 10"""

STREAM_LATEST_SUMMARIES = LATEST_SUMMARIES

STREAM_NEGATIVE_MENTIONS = f"""
SELECT DISTINCT doc_id, chunk_no, {utc("ts")} AS ts, tag
FROM {TAGS} JOIN sentiment_index USING (doc_id, chunk_no, ts)
WHERE list_contains(result, 'negative')"""

STREAM_DASHBOARD_REFRESH = VIDEO_PANELS

STREAM_POOLED_DASHBOARD = DASHBOARD_PANELS

DASHBOARD_FROM_CONNECTOR = f"""
WITH sentiment_index AS MATERIALIZED ({STREAM_SENTIMENT}), entity_index AS MATERIALIZED ({STREAM_ENTITIES}),
    summary_index AS MATERIALIZED ({STREAM_SUMMARIES})
SELECT * FROM ({DASHBOARD_PANELS})"""
