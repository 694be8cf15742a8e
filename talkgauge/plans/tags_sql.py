"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.tags`."""

from talkgauge.plans.shared_sql import LABEL_COUNTS, TAGS, lower_sql, video_top_tags_sql

_TAGS_WITH_POSITION = (
    f"(SELECT * FROM {TAGS} WHERE doc_id IS NOT NULL AND chunk_no IS NOT NULL)"
)
_CHUNK_TAGS = f"(SELECT DISTINCT doc_id, chunk_no, tag FROM {_TAGS_WITH_POSITION})"

TAG_DISCUSSION_SPANS = f"""
WITH steps AS (
    SELECT *, chunk_no::BIGINT - lag(chunk_no) OVER (PARTITION BY doc_id, tag ORDER BY chunk_no) AS step
    FROM {_TAGS_WITH_POSITION})
SELECT doc_id, tag, min(chunk_no) AS first_chunk, max(chunk_no) AS last_chunk,
    count(*) AS n_mentions, count(DISTINCT chunk_no) AS n_chunks
FROM (SELECT *, count(*) FILTER (step > 10) OVER (PARTITION BY doc_id, tag ORDER BY chunk_no) AS span
      FROM steps)
GROUP BY doc_id, tag, span"""

VIDEO_DISTINCTIVE_TAGS = f"""
WITH counts AS (SELECT doc_id, tag, count(*) AS n FROM {TAGS} WHERE doc_id IS NOT NULL GROUP BY ALL),
weighted AS (
    SELECT *, n * ln((SELECT count(DISTINCT doc_id) FROM counts) / n_videos) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS n_videos FROM counts))
SELECT doc_id, tag,
    row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, tag)::INT AS tag_rank,
    n, n_videos, weight
FROM weighted QUALIFY tag_rank <= 5"""

TAG_SENTIMENT = f"""
SELECT tag, count(*) AS n_chunks, {LABEL_COUNTS},
    count(*) FILTER (list_has_any(result, ['positive', 'neutral', 'negative']) IS NOT TRUE)
        AS n_unlabelled,
    (n_positive - n_negative) / n_chunks AS net_mood
FROM {_CHUNK_TAGS} LEFT JOIN (
    SELECT doc_id, chunk_no, flatten(list(coalesce(result, []))) AS result
    FROM sentiment_index GROUP BY doc_id, chunk_no) USING (doc_id, chunk_no)
GROUP BY tag"""

_TRIMMED_TAG = r"regexp_extract(tag, '(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}])?')"

TAG_SPELLING_VARIANTS = f"""
SELECT {lower_sql(_TRIMMED_TAG)} AS plain_form,
    first(tag ORDER BY n DESC, tag) AS main_tag, count(*) AS n_spellings,
    sum(n)::BIGINT AS n_mentions, max(n) AS n_main
FROM (SELECT tag, count(*) AS n FROM {TAGS} GROUP BY ALL)
WHERE plain_form <> '' GROUP BY plain_form HAVING n_spellings > 1"""

TAG_COOCCURRENCE = f"""
WITH tags AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM {_CHUNK_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_chunks, count(DISTINCT doc_id) AS n_videos,
    count(*) * (SELECT count(DISTINCT (doc_id, chunk_no)) FROM tags) / (a.size * b.size) AS lift
FROM tags a JOIN tags b USING (doc_id, chunk_no)
WHERE a.tag < b.tag GROUP BY a.tag, b.tag, a.size, b.size"""

TAG_THEMES = f"""
WITH RECURSIVE leads AS MATERIALIZED (
    SELECT doc_id, tag, count(*) OVER (PARTITION BY tag) AS n_videos FROM {video_top_tags_sql(5)}),
links AS MATERIALIZED (
    SELECT a.tag AS one, b.tag AS other FROM leads a JOIN leads b USING (doc_id)
    GROUP BY a.tag, b.tag, a.n_videos, b.n_videos
    HAVING 5 * count(*) >= a.n_videos + b.n_videos - count(*)),
reach(tag, reached) AS (
    SELECT tag, tag FROM leads
    UNION SELECT other, reached FROM reach JOIN links ON one = tag WHERE reached < other)
SELECT *, count(*) OVER (PARTITION BY theme) AS theme_size
FROM (SELECT tag, n_videos, min(reached) AS theme
      FROM (SELECT DISTINCT tag, n_videos FROM leads) JOIN reach USING (tag) GROUP BY ALL)"""
