"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.learning` that SQL can express."""

from talkgauge.plans import shared_sql as S
from talkgauge.plans.annotation_sql import MERGE_ENTITY_SPANS

_WITH_EXAMPLES = """WITH examples AS MATERIALIZED (
    SELECT row_number() OVER () AS example_no, * FROM (
        SELECT DISTINCT doc_id, chunk_no, text, result[1] AS stored_label FROM sentiment_index
        WHERE doc_id IS NOT NULL AND chunk_no IS NOT NULL AND text IS NOT NULL
            AND len(result) = 1 AND result[1] IN ('positive', 'neutral', 'negative')))"""

LEARN_SENTIMENT_LEXICON = f"""{_WITH_EXAMPLES},
totals AS (
    SELECT count(*) FILTER (stored_label = 'positive') AS p,
        count(*) FILTER (stored_label = 'negative') AS q
    FROM examples)
SELECT term, count(DISTINCT example_no) FILTER (stored_label = 'positive') AS n_positive,
    count(DISTINCT example_no) FILTER (stored_label = 'negative') AS n_negative,
    ln((n_positive + 1) * (q + 2) / ((n_negative + 1) * (p + 2))) AS weight
FROM {S.terms_sql("examples", "example_no, stored_label")}, totals
GROUP BY term, p, q HAVING n_positive + n_negative >= 5"""

EVALUATE_SENTIMENT_LEXICON = f"""{_WITH_EXAMPLES},
names AS (SELECT label FROM {S.LABELS})
SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY stored_label), 0) AS pct
FROM (
    SELECT a.label AS stored_label, b.label AS lexicon_label, count(example_no) AS n
    FROM names a JOIN names b ON true LEFT JOIN {S.scores_sql("examples", "example_no")} scored
        ON scored.stored_label = a.label AND scored.label = b.label
    GROUP BY a.label, b.label)"""

EVALUATE_ENTITY_TAGGER = f"""
WITH chunks AS (SELECT chunk_id, text FROM annotated_chunks WHERE tokens IS NOT NULL)
SELECT entity_type, count(gold.mention_no) AS n_gold,
    count(DISTINCT (chunk_id, begin_at)) FILTER (tag IS NOT NULL) AS n_found,
    count(DISTINCT (chunk_id, begin_at)) FILTER (tag IS NOT NULL AND mention IS NOT NULL) AS n_correct,
    n_correct / nullif(n_found, 0) AS precision_rate, n_correct / nullif(n_gold, 0) AS recall_rate
FROM ({MERGE_ENTITY_SPANS}) gold FULL JOIN {S.mentions_sql("chunks", "chunk_id")} found
    USING (chunk_id, entity_type, begin_at, end_at)
GROUP BY entity_type"""
