"""DuckDB reference SQL for the queries in :mod:`talkgauge.plans.annotation`."""

from talkgauge.plans import shared_sql as S
from talkgauge.plans.shared_sql import CHUNK_KEYS, WITH_CHUNKS
from talkgauge.plans.summaries_sql import build_summaries_sql

_SCORES = S.scores_sql("chunks", CHUNK_KEYS)
_MENTIONS = S.mentions_sql("chunks", CHUNK_KEYS)
_TRANSCRIPT_TIMESTAMPS = (
    f"(SELECT doc_id, {S.utc('transcribed_at')} AS ts FROM transcripts)"
)


def video_counts_sql(outer_alias: str) -> str:
    """Return correlated subqueries for a video's label and mention counts from ``scores`` and ``mentions``."""
    same_video = f"doc_id IS NOT DISTINCT FROM {outer_alias}.doc_id"
    return f"""
        (SELECT count(*) FROM scores WHERE {same_video} AND label = 'positive') AS n_positive,
        (SELECT count(*) FROM scores WHERE {same_video} AND label = 'neutral') AS n_neutral,
        (SELECT count(*) FROM scores WHERE {same_video} AND label = 'negative') AS n_negative,
        (SELECT count(*) FROM mentions WHERE {same_video}) AS n_mentions"""


_TOP_TAG = """(
    SELECT doc_id, tag AS top_tag, min(chunk_no) AS first_chunk,
        median(chunk_no::DOUBLE) AS median_chunk
    FROM mentions WHERE length(tag) <= 256 GROUP BY doc_id, tag
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, tag) = 1)"""

SCORE_CHUNK_SENTIMENT = (
    f"{WITH_CHUNKS} SELECT {CHUNK_KEYS}, n_matched, score, label FROM {_SCORES}"
)

SENTIMENT_ROWS = f"""{WITH_CHUNKS}
SELECT doc_id, ts, chunk_no, text, [label] AS result FROM {_SCORES} JOIN {_TRANSCRIPT_TIMESTAMPS} USING (doc_id)"""

TRANSCRIPT_SENTIMENT_SHARES = f"""{WITH_CHUNKS}
SELECT doc_id, labels.label, nullif(count(*) FILTER (scores.label = labels.label), 0) AS n,
    100 * n / count(*) AS pct
FROM {_SCORES} AS scores, {S.LABELS} GROUP BY doc_id, labels.label"""

LABEL_WITH_SUPPLIED_MODEL = f"""{WITH_CHUNKS},
logits AS (
    SELECT {CHUNK_KEYS}, avg(embedding[1]::DOUBLE) AS a, avg(embedding[2]::DOUBLE) AS b,
        avg(embedding[3]::DOUBLE) AS c, greatest(a, b, c) AS best
    FROM {S.terms_sql("chunks", CHUNK_KEYS, S.WORD_TOKENS + "[:128]")}
    JOIN word_vectors USING (term) GROUP BY {CHUNK_KEYS})
SELECT {CHUNK_KEYS},
    CASE best WHEN a THEN 'negative' WHEN b THEN 'neutral' WHEN c THEN 'positive' END AS label,
    1 / (exp(a - best) + exp(b - best) + exp(c - best)) AS confidence,
    CASE WHEN best IS NULL THEN 'The model knows none of the tokens.' END AS error_text
FROM chunks LEFT JOIN logits USING ({CHUNK_KEYS})"""

TAG_TOKENS = f"""{WITH_CHUNKS}
SELECT {CHUNK_KEYS}, token_no, token,
    coalesce(CASE WHEN starts THEN 'B-' ELSE 'I-' END || entity_type, 'O') AS bio_tag
FROM {S.typed_tokens_sql("chunks", CHUNK_KEYS)}"""

MERGE_ENTITY_SPANS = f"""
WITH typed AS (
    SELECT chunk_id, text, place, token.*,
        CASE WHEN regexp_matches(token.tag, '^[BI]-') AND token.begin_at BETWEEN 0 AND token.end_at
                  AND token.end_at < length(text) THEN substring(token.tag, 3) END AS entity_type
    FROM {S.listed("annotated_chunks", "tokens", "token", "chunk_id, text")}),
marked AS (
    SELECT *, NOT (starts_with(tag, 'I-')
        AND entity_type IS NOT DISTINCT FROM lag(entity_type) OVER in_order
        AND sentence_no IS NOT DISTINCT FROM lag(sentence_no) OVER in_order) AS starts
    FROM typed WINDOW in_order AS (PARTITION BY chunk_id ORDER BY place)),
runs AS (
    SELECT chunk_id, text, (run - 1)::INT AS mention_no, entity_type,
        arg_min(begin_at, place) AS begin_at, arg_max(end_at, place) AS end_at
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY chunk_id ORDER BY place) AS run
          FROM marked WHERE entity_type IS NOT NULL)
    GROUP BY ALL)
SELECT * EXCLUDE (text), substring(text, begin_at + 1, greatest(end_at - begin_at + 1, 0)) AS mention
FROM runs"""

EXTRACT_MENTIONS = f"{WITH_CHUNKS} SELECT * FROM {_MENTIONS}"

ENTITY_ROWS = f"""{WITH_CHUNKS}
SELECT doc_id, ts, chunk_no, text, mention_no, tag AS entities
FROM {_MENTIONS} JOIN chunks USING ({CHUNK_KEYS}) JOIN {_TRANSCRIPT_TIMESTAMPS} USING (doc_id)"""

TOP_TAGS_BY_TYPE = f"""{WITH_CHUNKS}
SELECT entity_type, tag,
    row_number() OVER (PARTITION BY entity_type ORDER BY count(*) DESC, tag)::INT AS tag_rank,
    count(*) AS n, count(DISTINCT doc_id) AS n_videos
FROM {_MENTIONS} WHERE length(tag) <= 256 GROUP BY entity_type, tag QUALIFY tag_rank <= 10"""

BOUNDARY_CUT_MENTIONS = f"""{WITH_CHUNKS},
whole AS (SELECT doc_id, string_agg(text, ' ' ORDER BY chunk_no) AS text FROM chunks GROUP BY ALL),
starts AS (
    SELECT {CHUNK_KEYS}, (sum(length(text) + 1) OVER (PARTITION BY doc_id ORDER BY chunk_no)
        - length(text) - 1)::INT AS start_at
    FROM chunks)
SELECT m.doc_id, a.chunk_no AS first_chunk, b.chunk_no AS last_chunk, entity_type, tag
FROM {S.mentions_sql("whole", "doc_id")} m
ASOF JOIN starts a ON m.doc_id = a.doc_id AND m.begin_at >= a.start_at
ASOF JOIN starts b ON m.doc_id = b.doc_id AND m.end_at >= b.start_at
WHERE a.chunk_no <> b.chunk_no"""

ANALYZE_TRANSCRIPTS = f"""{WITH_CHUNKS},
scores AS MATERIALIZED {_SCORES}, mentions AS MATERIALIZED {_MENTIONS}
SELECT doc_id, (SELECT count(*) FROM chunks WHERE doc_id = t.doc_id) AS n_chunks, {video_counts_sql("t")},
    top_tag, first_chunk, median_chunk, summary
FROM {build_summaries_sql("transcripts", "doc_id")} t LEFT JOIN {_TOP_TAG} USING (doc_id)"""

_DOCUMENT_TYPE = r"""CASE WHEN regexp_full_match(token, '\p{Lu}\p{Ll}{2,}') THEN 'ORG'
    WHEN regexp_full_match(token, '[0-9]+') THEN 'CARDINAL' END"""

ANALYZE_DOCUMENTS = f"""
WITH chunks AS MATERIALIZED {S.chunks_sql("documents")},
lexicon AS (
    SELECT unnest(['and', 'with', 'best', 'et', 'und', 'y']) AS term, 1 AS weight
    UNION ALL SELECT unnest(['to', 'no', 'stupid', 'idiot', 'des', 'nicht']), -1),
scores AS MATERIALIZED {S.scores_sql("chunks", CHUNK_KEYS, "lexicon")},
mentions AS MATERIALIZED {S.mentions_sql("chunks", CHUNK_KEYS, _DOCUMENT_TYPE)}
SELECT doc_id, {video_counts_sql("d")}, top_tag FROM documents d LEFT JOIN {_TOP_TAG} USING (doc_id)"""
