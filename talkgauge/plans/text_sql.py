"""DuckDB SQL equivalents of the queries in :mod:`talkgauge.plans.text`."""

from talkgauge.functions.text import ABBREVIATIONS
from talkgauge.plans.shared_sql import (
    CHUNK_KEYS,
    WITH_CHUNKS,
    WORD,
    listed,
    lower_sql,
    tokens_sql,
)

_WORDS = f"regexp_extract_all(text, '{WORD}')"
_QUOTED_ABBREVIATIONS = ", ".join(f"'{word}.'" for word in ABBREVIATIONS)


def build_sentences_sql(source: str, keys: str) -> str:
    """Build a subquery with ``sentence_no``, ``begin_at``, ``end_at`` and ``sentence`` for each sentence."""
    return f"""(
        SELECT {keys}, sentence_no::INT AS sentence_no, min(offset_at)::INT AS begin_at,
            max(offset_at + length(word) - 1)::INT AS end_at,
            string_agg(word, ' ' ORDER BY place) AS sentence
        FROM (
            SELECT *, coalesce(sum(length(word) + 1) OVER earlier, 0) AS offset_at,
                count(*) FILTER (regexp_matches(word, '[.!?]$') AND word NOT IN ({_QUOTED_ABBREVIATIONS}))
                    OVER earlier AS sentence_no
            FROM {listed(source, _WORDS, "word", keys)}
            WINDOW earlier AS (PARTITION BY {keys} ORDER BY place
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        GROUP BY ALL)"""


SPLIT_WORDS = f"""
SELECT doc_id, place::INT AS word_no, word FROM {listed("transcripts", _WORDS, "word", "doc_id")}"""

CHUNK_WORDS = f"""{WITH_CHUNKS}
SELECT doc_id, coalesce(
    (SELECT list(text ORDER BY chunk_no) FROM chunks WHERE doc_id = t.doc_id), []) AS chunks
FROM transcripts t"""

CHUNK_TRANSCRIPTS = f"{WITH_CHUNKS} SELECT * FROM chunks"

ASSEMBLE_DOCUMENT = f"""{WITH_CHUNKS}
SELECT doc_id, chunk_no, 0 AS begin_at, (length(text) - 1)::INT AS end_at, text FROM chunks"""

SPLIT_SENTENCES = (
    f"{WITH_CHUNKS} SELECT * FROM {build_sentences_sql('chunks', CHUNK_KEYS)}"
)

TOKENIZE_CHUNKS = f"{WITH_CHUNKS} SELECT * FROM {tokens_sql('chunks', CHUNK_KEYS)}"

EMBED_TOKENS = f"""{WITH_CHUNKS}
SELECT doc_id, chunk_no, token_no, token, embedding
FROM {tokens_sql("chunks", CHUNK_KEYS)} LEFT JOIN word_vectors ON term = {lower_sql("token")}"""
