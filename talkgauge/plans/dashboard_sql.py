"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.dashboard`.

Each panel is grouped by video. The global panels reuse that SQL with a constant ``doc_id``.
"""

from talkgauge.plans import shared_sql as S
from talkgauge.plans.shared_sql import IN_TIME_RANGE, LABELS


def _result_ctes(doc_id_expr: str, condition: str = "true") -> str:
    def build_subquery(table: str, predicate: str) -> str:
        return f"""(SELECT * REPLACE ({doc_id_expr} AS doc_id) FROM {table}
                    WHERE {doc_id_expr} IS NOT NULL AND {predicate})"""

    return f"""WITH sentiment AS {build_subquery("sentiment_index", condition)},
        mentions AS {build_subquery("entity_index", condition)}, summaries AS {build_subquery("summary_index", "true")}"""


def _distribution_sql(videos_query: str) -> str:
    return f"""(
        SELECT *, 100 * n / sum(n) OVER (PARTITION BY doc_id) AS pct
        FROM (SELECT doc_id, label, nullif(count(*) FILTER (list_contains(result, label)), 0) AS n
              FROM ({videos_query}) LEFT JOIN sentiment USING (doc_id), {LABELS} GROUP BY ALL))"""


def _tag_counts_sql(videos_query: str) -> str:
    return f"""(
        SELECT doc_id, nullif(count(chunk_no), 0) AS n_mentions,
            nullif(count(DISTINCT chunk_no), 0) AS n_positions,
            nullif(count(DISTINCT entities) FILTER (length(entities) <= 256), 0) AS n_tags
        FROM ({videos_query}) LEFT JOIN mentions USING (doc_id) GROUP BY ALL)"""


_TIMELINE = f"""(
    WITH widths AS (SELECT unnest([1, 2, 5]) * (10 ** range)::BIGINT AS width FROM range(10)),
    extents AS (
        SELECT doc_id, low, high, min(width) AS bucket_width
        FROM (SELECT doc_id, min(chunk_no)::BIGINT AS low, max(chunk_no)::BIGINT AS high
              FROM sentiment GROUP BY ALL), widths
        WHERE high - low <= 833 * width GROUP BY ALL),
    buckets AS (
        SELECT doc_id, bucket_width, unnest(generate_series(
            floor(low / bucket_width)::BIGINT * bucket_width, high, bucket_width)) AS bucket_start
        FROM extents),
    placed AS (
        SELECT doc_id, result, floor(chunk_no / bucket_width)::BIGINT * bucket_width AS bucket_start
        FROM sentiment JOIN extents USING (doc_id))
    SELECT doc_id, bucket_start, label, bucket_width,
        nullif(count(*) FILTER (list_contains(result, label)), 0) AS n
    FROM buckets LEFT JOIN placed USING (doc_id, bucket_start), {LABELS} GROUP BY ALL)"""

_TAG_RANKING = """(
    SELECT doc_id, entities AS tag, count(*) AS n,
        row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, entities)::INT AS tag_rank,
        min(chunk_no) AS first_chunk, median(chunk_no::DOUBLE) AS median_chunk
    FROM mentions WHERE length(entities) <= 256 GROUP BY doc_id, entities)"""

_SUMMARY_COUNTS = """(
    SELECT doc_id, place > 1 AS is_other, CASE WHEN place = 1 THEN summary END AS summary,
        sum(n)::BIGINT AS n
    FROM (SELECT doc_id, summary, count(*) AS n,
              row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, summary) AS place
          FROM summaries WHERE length(summary) <= 5000 GROUP BY doc_id, summary)
    GROUP BY ALL)"""


def _panels_sql(videos_query: str) -> str:
    return f"""(
        SELECT doc_id, 'sentiment_distribution' AS panel, label AS item,
            NULL::BIGINT AS bucket_start, n, pct AS measure FROM {_distribution_sql(videos_query)}
        UNION ALL SELECT doc_id, 'sentiment_timeline', label, bucket_start, n, NULL FROM {_TIMELINE}
        UNION ALL SELECT doc_id, 'top_tags', tag, NULL, n, tag_rank
            FROM {_TAG_RANKING} WHERE tag_rank <= 10
        UNION ALL SELECT doc_id, 'tag_first_position', tag, NULL, n, first_chunk
            FROM {_TAG_RANKING} WHERE tag_rank <= 5
        UNION ALL SELECT doc_id, 'tag_median_position', tag, NULL, n, median_chunk
            FROM {_TAG_RANKING} WHERE tag_rank <= 5
        UNION ALL SELECT doc_id, 'top_summary', summary, NULL, n, NULL FROM {_SUMMARY_COUNTS}
        UNION ALL SELECT doc_id, 'tag_counts', unnest(['n_mentions', 'n_positions']), NULL,
            unnest([n_mentions, n_positions]), NULL FROM {_tag_counts_sql(videos_query)})"""


_POOLED = _result_ctes("0")
_PER_VIDEO = _result_ctes("doc_id")
_ONE_VIDEO = "SELECT 0 AS doc_id"
_TAGGED_VIDEOS = "SELECT DISTINCT doc_id FROM mentions"
_ALL_VIDEOS = " UNION ".join(
    f"SELECT doc_id FROM {name}" for name in ("sentiment", "mentions", "summaries")
)

DASHBOARD_PANELS = f"""{_result_ctes("0", IN_TIME_RANGE)}
SELECT * EXCLUDE (doc_id) FROM {_panels_sql(_ONE_VIDEO)}"""

VIDEO_PANELS = (
    f"{_result_ctes('doc_id', IN_TIME_RANGE)} SELECT * FROM {_panels_sql(_ALL_VIDEOS)}"
)

SENTIMENT_DISTRIBUTION = (
    f"{_POOLED} SELECT label, n, pct FROM {_distribution_sql(_ONE_VIDEO)}"
)

SENTIMENT_TIMELINE = f"{_POOLED} SELECT bucket_start, label, n FROM {_TIMELINE}"

TOP_TAGS = f"{_POOLED} SELECT tag, n, tag_rank FROM {_TAG_RANKING} WHERE tag_rank <= 10"

TAG_FIRST_POSITION = (
    f"{_POOLED} SELECT tag, n, first_chunk FROM {_TAG_RANKING} WHERE tag_rank <= 5"
)

TAG_MEDIAN_POSITION = (
    f"{_POOLED} SELECT tag, n, median_chunk FROM {_TAG_RANKING} WHERE tag_rank <= 5"
)

TAG_COUNTS = f"{_POOLED} SELECT * EXCLUDE (doc_id) FROM {_tag_counts_sql(_ONE_VIDEO)}"

TAG_MENTION_COUNT = (
    f"{_PER_VIDEO} SELECT doc_id, n_mentions FROM {_tag_counts_sql(_TAGGED_VIDEOS)}"
)

TAGGED_CHUNK_COUNT = (
    f"{_PER_VIDEO} SELECT * EXCLUDE (n_mentions) FROM {_tag_counts_sql(_TAGGED_VIDEOS)}"
)

TOP_SUMMARY = f"{_POOLED} SELECT is_other, summary, n FROM {_SUMMARY_COUNTS}"

VIDEO_SENTIMENT_DISTRIBUTION = f"""{_PER_VIDEO}
SELECT * FROM {_distribution_sql("SELECT DISTINCT doc_id FROM sentiment")}"""

VIDEO_SENTIMENT_TIMELINE = f"{_PER_VIDEO} SELECT * FROM {_TIMELINE}"

VIDEO_TOP_TAGS = f"SELECT * FROM {S.video_top_tags_sql(10)}"

LABEL_FILTER = f"""
SELECT doc_id, {S.utc("ts")} AS ts, chunk_no, text FROM sentiment_index
WHERE list_contains(result, 'negative')"""

TIME_RANGE_FILTER = f"""
SELECT * REPLACE ({S.utc("ts")} AS ts) FROM entity_index WHERE {IN_TIME_RANGE}"""

FILTER_SENTIMENT_RESULTS = f"{LABEL_FILTER} AND {IN_TIME_RANGE}"

KEYWORD_VALUE = """
SELECT doc_id, chunk_no, entities, CASE WHEN length(entities) <= 256 THEN entities END AS tag
FROM entity_index"""

KEYWORD_CAP_AUDIT = """
SELECT field_name, doc_id, count(*) FILTER (size > cap) AS n_hidden,
    count(*) FILTER (size <= cap) AS n_visible, max(size)::INT AS longest
FROM (SELECT 'entities' AS field_name, doc_id, length(entities) AS size, 256 AS cap FROM entity_index
      UNION ALL SELECT 'summary', doc_id, length(summary), 5000 FROM summary_index)
GROUP BY field_name, doc_id HAVING n_hidden > 0"""

SEARCH_CHUNKS = f"""
WITH passages AS MATERIALIZED (
    SELECT DISTINCT doc_id, chunk_no, text, len({S.WORD_TOKENS}) AS size
    FROM sentiment_index WHERE doc_id IS NOT NULL AND chunk_no IS NOT NULL AND text IS NOT NULL),
found AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS d
    FROM (SELECT *, count(*) AS f FROM {S.terms_sql("passages", "*")}
          WHERE term IN ('great', 'camera', 'price') GROUP BY ALL)),
scored AS (
    SELECT doc_id, chunk_no, text, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * f
        / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM found, (SELECT count(*) AS n, avg(size) AS mean_size FROM passages) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, doc_id, chunk_no, text)::INT AS hit_rank, *
FROM scored QUALIFY hit_rank <= 100"""
