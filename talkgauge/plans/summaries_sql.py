"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.summaries`."""

from talkgauge.plans.events_sql import DECODED_RECORDS
from talkgauge.plans.shared_sql import (
    WORD_TOKENS,
    listed,
    lower_sql,
    terms_sql,
    utc,
    video_top_tags_sql,
)
from talkgauge.plans.text_sql import build_sentences_sql

_CONTENT_TERMS = r"regexp_extract_all(sentence, '\p{L}{4,}')"


def build_summaries_sql(source: str, key: str) -> str:
    """Build a subquery that returns the extractive ``summary`` and its ``n_sentences`` for each text."""
    return f"""(
        WITH sentences AS MATERIALIZED {build_sentences_sql(source, key)},
        frequencies AS (
            SELECT {key}, sentence_no, count(*) OVER (PARTITION BY {key}, term) AS frequency
            FROM {terms_sql("sentences", f"{key}, sentence_no", _CONTENT_TERMS)}),
        scores AS (
            SELECT {key}, sentence_no, 1000 * sum(frequency) // count(*) AS score
            FROM frequencies GROUP BY ALL),
        firsts AS (
            SELECT {key}, sentence_no, substring(sentence, 1, 1700) AS cut, coalesce(score, 0) AS score
            FROM sentences LEFT JOIN scores USING ({key}, sentence_no)
            QUALIFY row_number() OVER (PARTITION BY {key}, sentence ORDER BY sentence_no) = 1),
        chosen AS (
            SELECT * FROM firsts QUALIFY
                sum(length(cut) + 1) OVER (PARTITION BY {key} ORDER BY score DESC, sentence_no) <= 1701)
        SELECT {key}, CASE WHEN text IS NOT NULL THEN coalesce(joined, '') END AS summary,
            coalesce(n, 0)::INT AS n_sentences
        FROM {source} LEFT JOIN (
            SELECT {key}, string_agg(cut, ' ' ORDER BY sentence_no) AS joined, count(*) AS n
            FROM chosen GROUP BY ALL) USING ({key}))"""


REPLIES = """(
    SELECT *, CASE WHEN json_type(reply, '$.choices[0].message.content') = 'VARCHAR'
                   THEN nullif(reply ->> '$.choices[0].message.content', '') END AS content
    FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS reply
          FROM summary_replies))"""

LATEST_SUMMARIES = f"""
SELECT doc_id, {utc("ts")} AS ts, summary FROM summary_index
WHERE doc_id IS NOT NULL AND summary <> ''
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ts DESC NULLS LAST, summary DESC) = 1"""

SUMMARIZE_TRANSCRIPTS = f"SELECT * FROM {build_summaries_sql('transcripts', 'doc_id')}"

SUMMARY_ROWS = f"""
SELECT doc_id, {utc("transcribed_at")} AS ts, summary
FROM transcripts JOIN {build_summaries_sql("transcripts", "doc_id")} USING (doc_id)"""

SUMMARY_RESPONSE = f"SELECT reply_id, content FROM {REPLIES}"

PARSE_SUMMARY_REPLIES = f"""
SELECT reply_id, doc_id,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
         WHEN reply IS NULL THEN 'malformed'
         WHEN content IS NULL THEN 'no_content'
         WHEN (reply ->> '$.choices[0].finish_reason') = 'length' THEN 'clipped'
         ELSE 'ok' END AS outcome,
    CASE WHEN http_status = 200 THEN content END AS summary, length(summary)::INT AS n_chars
FROM {REPLIES}"""

SUMMARIES_TO_RETRY = f"""
SELECT doc_id, log_offset, count(reply_id) AS n_calls,
    last(outcome ORDER BY received_at, reply_id) AS last_outcome
FROM (SELECT doc_id, max(log_offset) AS log_offset FROM {DECODED_RECORDS}
      WHERE topic = 'summary' AND doc_id IS NOT NULL AND text <> '' GROUP BY doc_id)
LEFT JOIN (SELECT * FROM ({PARSE_SUMMARY_REPLIES}) JOIN summary_replies USING (reply_id, doc_id))
    USING (doc_id)
GROUP BY doc_id, log_offset HAVING count(*) FILTER (outcome = 'ok') = 0"""


def _build_usage_sum_sql(usage_field: str) -> str:
    return f"""coalesce(sum(CASE WHEN json_type(reply, '$.usage.{usage_field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(reply ->> '$.usage.{usage_field}' AS BIGINT) END), 0)::BIGINT AS {usage_field}"""


SUMMARY_SERVICE_USAGE = f"""
SELECT {utc("received_at")}::DATE AS call_day,
    CASE WHEN json_type(reply, '$.model') = 'VARCHAR' THEN reply ->> '$.model' END AS model_name,
    count(*) AS n_calls, count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
    count(DISTINCT doc_id) AS n_videos, {_build_usage_sum_sql("prompt_tokens")}, {_build_usage_sum_sql("completion_tokens")}
FROM {REPLIES} GROUP BY ALL"""

SUMMARY_LENGTH_AUDIT = f"""
SELECT *, 100 * n / sum(n) OVER (PARTITION BY ingest_day) AS pct
FROM (
    SELECT {utc("ts")}::DATE AS ingest_day,
        CASE WHEN coalesce(summary, '') = '' THEN 'missing'
             WHEN length(summary) < 1500 THEN 'short'
             WHEN length(summary) <= 1700 THEN 'ok'
             WHEN length(summary) <= 5000 THEN 'long'
             ELSE 'hidden' END AS band,
        count(*) AS n
    FROM summary_index GROUP BY ALL)"""

SUMMARY_TAG_COVERAGE = f"""
SELECT doc_id, count(*)::INT AS n_tags,
    (count(*) FILTER (contains({lower_sql("summary")}, {lower_sql("tag")})))::INT AS n_named,
    n_named / n_tags AS coverage
FROM {video_top_tags_sql(10)} JOIN ({LATEST_SUMMARIES}) USING (doc_id)
GROUP BY doc_id"""

EVALUATE_SUMMARIZER = f"""
WITH records AS MATERIALIZED (SELECT log_offset, doc_id, text FROM {DECODED_RECORDS} WHERE topic = 'summary'),
pairs AS MATERIALIZED (
    SELECT * FROM (
        SELECT doc_id, first(summary ORDER BY log_offset) AS offline
        FROM records JOIN {build_summaries_sql("records", "log_offset")} USING (log_offset)
        WHERE summary <> '' GROUP BY doc_id)
    JOIN (
        SELECT doc_id, first(content ORDER BY received_at, reply_id) AS hosted FROM {REPLIES}
        WHERE reply_id IN (SELECT reply_id FROM ({PARSE_SUMMARY_REPLIES}) WHERE outcome = 'ok')
        GROUP BY doc_id) USING (doc_id)),
texts AS (SELECT doc_id, unnest([0, 1]) AS side, unnest([offline, hosted]) AS text FROM pairs),
tokens AS (
    SELECT doc_id, side, place, {lower_sql("token")} AS term
    FROM {listed("texts", WORD_TOKENS, "token", "doc_id, side")}),
grams AS (
    SELECT doc_id, side, 1 AS gram_size, term AS gram FROM tokens UNION ALL
    SELECT doc_id, side, 2, term || ' ' || lead(term) OVER (PARTITION BY doc_id, side ORDER BY place)
    FROM tokens),
counted AS (
    SELECT doc_id, gram_size, count(gram) FILTER (side = 0) AS a, count(gram) FILTER (side = 1) AS b
    FROM grams GROUP BY doc_id, gram_size, gram
    UNION ALL SELECT doc_id, unnest([1, 2]), 0, 0 FROM pairs)
SELECT doc_id, gram_size, sum(a)::BIGINT AS n_extract, sum(b)::BIGINT AS n_hosted,
    sum(least(a, b))::BIGINT AS n_shared, n_shared / nullif(n_extract, 0) AS precision_rate,
    n_shared / nullif(n_hosted, 0) AS recall_rate
FROM counted GROUP BY doc_id, gram_size"""
