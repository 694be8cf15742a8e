"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.mood`."""

from talkgauge.plans.requests_sql import IS_VALID_MODEL_SIZE
from talkgauge.plans.shared_sql import LABEL_COUNTS, LABELS, utc

_CHUNK_SENTIMENT_FLAGS = """(
    SELECT *, coalesce(list_contains(result, 'positive'), false)::INT AS up,
        coalesce(list_contains(result, 'negative'), false)::INT AS down
    FROM sentiment_index WHERE doc_id IS NOT NULL AND chunk_no IS NOT NULL)"""

VIDEO_SENTIMENT_TREND = f"""
SELECT DISTINCT doc_id, chunk_no,
    avg(up - down) OVER (in_order RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS mood,
    (sum(up - down) OVER in_order)::BIGINT AS balance
FROM {_CHUNK_SENTIMENT_FLAGS} WINDOW in_order AS (PARTITION BY doc_id ORDER BY chunk_no::BIGINT)"""

SENTIMENT_RUNS = f"""
WITH chunks AS (
    SELECT doc_id, chunk_no,
        CASE max(up) - max(down) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' END AS label
    FROM {_CHUNK_SENTIMENT_FLAGS} GROUP BY ALL)
SELECT doc_id, min(chunk_no) AS first_chunk, max(chunk_no) AS last_chunk, label, count(*) AS n_chunks
FROM (SELECT *, chunk_no - row_number() OVER (PARTITION BY doc_id, label ORDER BY chunk_no) AS run
      FROM chunks WHERE label IS NOT NULL)
GROUP BY doc_id, label, run HAVING n_chunks >= 3"""

SENTIMENT_ARC = f"""
WITH tenths AS (
    SELECT *, (10 * chunk_no::BIGINT // (max(chunk_no::BIGINT) OVER (PARTITION BY doc_id) + 1))::INT
        AS tenth
    FROM {_CHUNK_SENTIMENT_FLAGS} WHERE chunk_no >= 0)
SELECT tenth, label, sum(held)::BIGINT AS n, count(*) AS n_videos, avg(100 * held / n_rows) AS mean_pct
FROM (SELECT doc_id, tenth, label, count(*) AS n_rows,
          count(*) FILTER (list_contains(result, label)) AS held
      FROM tenths, {LABELS} GROUP BY ALL)
GROUP BY ALL"""

SENTIMENT_BY_MODEL_SIZE = f"""
SELECT model_size, request_day, count(DISTINCT doc_id) AS n_videos, count(*) AS n_rows, {LABEL_COUNTS}
FROM sentiment_index JOIN (
    SELECT doc_id, CASE WHEN {IS_VALID_MODEL_SIZE} THEN model_size ELSE 'other' END AS model_size,
        {utc("requested_at")}::DATE AS request_day
    FROM video_requests) USING (doc_id)
GROUP BY ROLLUP (model_size, request_day) HAVING n_rows > 0"""
