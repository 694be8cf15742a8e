"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.requests`."""

from talkgauge.plans.shared_sql import utc

_REQUESTS_WITH_VIDEO_KEY = """(
    SELECT *, nullif(
        regexp_extract(user_input, '(?:v=|/)([A-Za-z0-9_-]{11})(?:[^A-Za-z0-9_-]|$)', 1), ''
    ) AS video_key
    FROM video_requests)"""

IS_VALID_MODEL_SIZE = (
    "coalesce(model_size IN ('tiny', 'base', 'small', 'medium'), false)"
)
TITLE = r"""
regexp_replace(string_split(audio_path, '/')[-1], '(?s)^(\.*[^.].*)\.[^.]*$', '\1') || '.mp3'"""

VALIDATE_REQUESTS = f"""
SELECT doc_id, video_key,
    CASE WHEN video_key IS NULL THEN 'bad_link' WHEN {IS_VALID_MODEL_SIZE} THEN 'ok' ELSE 'bad_size' END
        AS status,
    CASE WHEN status = 'ok' THEN first_value(doc_id)
        OVER (PARTITION BY video_key, model_size ORDER BY requested_at, doc_id) END AS first_doc_id
FROM {_REQUESTS_WITH_VIDEO_KEY}"""

VIDEO_HISTORY = f"""
SELECT video_key, count(*) AS n_requests, {utc("min(requested_at)")} AS first_requested,
    {utc("max(requested_at)")} AS last_requested, count(stored) AS n_analysed,
    last(doc_id ORDER BY requested_at, doc_id) FILTER (stored IS NOT NULL) AS latest_doc_id,
    last(stored ORDER BY requested_at, doc_id) FILTER (stored IS NOT NULL) AS n_chunks
FROM {_REQUESTS_WITH_VIDEO_KEY} LEFT JOIN (
    SELECT doc_id, count(DISTINCT chunk_no) AS stored FROM sentiment_index GROUP BY ALL) USING (doc_id)
WHERE video_key IS NOT NULL GROUP BY ALL"""

REQUEST_FUNNEL = f"""
WITH stages (name, stage_no, n_services) AS (
    VALUES ('download', 1, 1), ('transcribe', 2, 1), ('intake', 3, 1), ('publish', 4, 1),
        ('sentiment', 5, 3), ('entities', 5, 3), ('summary', 5, 3)),
tried AS (
    SELECT doc_id, name, stage_no, n_services, bool_or(lower(outcome) = 'ok') AS done
    FROM service_log JOIN stages ON name = lower(service)
    WHERE lower(outcome) IN ('ok', 'error', 'timeout') GROUP BY ALL),
progress AS (
    SELECT doc_id, max(stage_no) FILTER (n_done = n_services) AS reached,
        max(stage_no) FILTER (n_done < n_tried) AS stuck
    FROM (SELECT doc_id, stage_no, n_services, count_if(done) AS n_done, count(*) AS n_tried
          FROM tried GROUP BY ALL)
    GROUP BY ALL)
SELECT {utc("requested_at")}::DATE AS request_day,
    coalesce(['downloaded', 'transcribed', 'ingested', 'published', 'analysed'][reached], 'requested')
        AS stage,
    count(*) AS n_requests, count(*) FILTER (stuck > coalesce(reached, 0)) AS n_failing
FROM video_requests LEFT JOIN progress USING (doc_id) GROUP BY ALL"""

REQUEST_TURNAROUND = """
SELECT doc_id, model_size, count(*) AS n_chunks, count(*) - count(wait) AS n_mistimed,
    min(wait) / 1e6 AS seconds_to_first, max(wait) / 1e6 AS seconds_to_last
FROM (
    SELECT doc_id, model_size, chunk_no,
        min(epoch_us(ts) - epoch_us(requested_at)) FILTER (ts BETWEEN requested_at AND now()) AS wait
    FROM video_requests JOIN sentiment_index USING (doc_id)
    WHERE chunk_no IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

MEDIA_NAME = f"SELECT doc_id, {TITLE} AS title FROM video_requests"
