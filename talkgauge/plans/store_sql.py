"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.store`."""

from talkgauge.plans.shared_sql import (
    DASHBOARD_START,
    LABEL_COUNTS,
    utc,
    video_top_tags_sql,
)

_ALL_RESULT_ROWS = """(
    SELECT 'sentiment' AS view_name, 'sentiment_index' AS index_name, doc_id, ts, text AS content
    FROM sentiment_index
    UNION ALL SELECT 'entities', 'entity_index', doc_id, ts, entities FROM entity_index
    UNION ALL SELECT 'summary', 'summary_index', doc_id, ts, summary FROM summary_index)"""

LOAD_RESULT_STORE = f"""
SELECT view_name, {utc("ts")}::DATE AS ingest_day, count(*) AS n_rows,
    count(DISTINCT doc_id) AS n_videos, coalesce(sum(length(content)), 0)::BIGINT AS n_chars
FROM {_ALL_RESULT_ROWS} GROUP BY ALL"""

UPSERT_SENTIMENT_RESULTS = f"""
SELECT doc_id, chunk_no, {utc("ts")} AS ts, text, result[1] AS label FROM sentiment_index
WHERE doc_id IS NOT NULL AND chunk_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id, chunk_no
    ORDER BY ts DESC NULLS LAST, label DESC NULLS LAST, text DESC NULLS LAST) = 1"""

REPLACE_REANALYSED_MENTIONS = f"""
SELECT doc_id, chunk_no, {utc("ts")} AS ts, entities FROM entity_index
WHERE doc_id IS NOT NULL AND chunk_no IS NOT NULL
QUALIFY rank() OVER (PARTITION BY doc_id, chunk_no ORDER BY ts DESC NULLS LAST) = 1"""

PURGE_EXPIRED_VIDEOS = f"""
SELECT index_name, count(*) FILTER (expired) AS n_removed, count(*) FILTER (NOT expired) AS n_kept,
    count(DISTINCT doc_id) FILTER (expired) AS videos_removed,
    count(DISTINCT doc_id) FILTER (NOT expired) AS videos_kept
FROM (VALUES ('sentiment_index'), ('entity_index'), ('summary_index')) AS indexes(index_name)
LEFT JOIN (
    SELECT index_name, doc_id, coalesce(requested_at < {DASHBOARD_START}, false) AS expired
    FROM {_ALL_RESULT_ROWS} LEFT JOIN video_requests USING (doc_id)) USING (index_name)
GROUP BY ALL"""

EXPORT_VIDEO_REPORTS = f"""
WITH videos AS (SELECT DISTINCT doc_id FROM {_ALL_RESULT_ROWS} WHERE doc_id IS NOT NULL),
labels AS (
    SELECT doc_id, {LABEL_COUNTS} FROM videos LEFT JOIN sentiment_index USING (doc_id) GROUP BY ALL),
counters AS (
    SELECT doc_id, count(chunk_no) AS n_mentions, count(DISTINCT chunk_no) AS n_positions
    FROM videos LEFT JOIN entity_index USING (doc_id) GROUP BY ALL),
tags AS (SELECT doc_id, list(tag ORDER BY tag_rank) AS ranked FROM {video_top_tags_sql(10)} GROUP BY ALL),
extracts AS (
    SELECT doc_id, summary FROM summary_index WHERE length(summary) <= 5000 GROUP BY doc_id, summary
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, summary) = 1)
SELECT doc_id, n_positive, n_neutral, n_negative, n_mentions, n_positions,
    coalesce(ranked, []) AS top_tags, summary
FROM labels JOIN counters USING (doc_id)
LEFT JOIN tags USING (doc_id) LEFT JOIN extracts USING (doc_id)"""

REBUILD_TRANSCRIPTS = """
SELECT doc_id, chunk_no // 1000 AS page_no, min(chunk_no) AS first_chunk,
    max(chunk_no) AS last_chunk, count(*) AS n_chunks, string_agg(text, ' ' ORDER BY chunk_no) AS text
FROM (
    SELECT * FROM sentiment_index WHERE doc_id IS NOT NULL AND text IS NOT NULL AND chunk_no >= 0
    QUALIFY row_number() OVER (PARTITION BY doc_id, chunk_no ORDER BY ts DESC NULLS LAST, text DESC) = 1)
GROUP BY ALL"""
