"""DuckDB SQL fragments shared by the ``_sql`` modules in this package."""

WORD = r"[^\t-\r\x1c-\x20\x85\p{Z}]+"
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:[''’.,-][\p{L}\p{N}]+)*"
WORD_TOKENS = f"regexp_extract_all(text, '{WORD_TOKEN_PATTERN}')"
LABELS = "(VALUES ('positive'), ('neutral'), ('negative')) AS labels(label)"
DASHBOARD_START = "TIMESTAMPTZ '2024-06-15 13:25:43.231+00'"
IN_TIME_RANGE = f"ts BETWEEN {DASHBOARD_START} AND now()"
TAGS = "(SELECT *, entities AS tag FROM entity_index WHERE length(entities) <= 256)"
LABEL_COUNTS = """
    count(*) FILTER (list_contains(result, 'positive')) AS n_positive,
    count(*) FILTER (list_contains(result, 'neutral')) AS n_neutral,
    count(*) FILTER (list_contains(result, 'negative')) AS n_negative"""


def lower_sql(text_expr: str) -> str:
    """Lowercase using Unicode rules. DuckDB's ``lower`` lacks the rules for dotted I and final sigma."""
    return rf"""lower(regexp_replace(replace({text_expr}, 'İ', 'i' || chr(775)),
        '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"""


GAZETTEER_TYPE = f"""coalesce(
    (SELECT entity_type FROM entity_gazetteer WHERE term = {lower_sql("token")}),
    CASE WHEN regexp_full_match(token, '[0-9]+') THEN 'CARDINAL' END)"""


def utc(column: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def listed(source: str, list_expr: str, alias: str, passthrough_cols: str) -> str:
    """Explode a list into one row per element, with its 0-based index as ``place``."""
    return f"""(
        SELECT {passthrough_cols}, unnest(pieces) AS {alias}, generate_subscripts(pieces, 1) - 1 AS place
        FROM (SELECT {passthrough_cols}, {list_expr} AS pieces FROM {source}))"""


def chunks_sql(source: str) -> str:
    """Select the ``doc_id``, ``chunk_no``, ``text`` and ``n_words`` of each chunk."""
    return f"""(
        SELECT doc_id, (place // 15)::INT AS chunk_no,
            string_agg(word, ' ' ORDER BY place) AS text, count(*)::INT AS n_words
        FROM {listed(source, f"regexp_extract_all(text, '{WORD}')", "word", "doc_id")}
        GROUP BY ALL)"""


def tokens_sql(source: str, keys: str) -> str:
    """Select the ``token_no``, ``begin_at``, ``end_at`` and ``token`` of each token."""
    raw_tokens = listed(
        source, f"regexp_extract_all(text, '(?s){WORD_TOKEN_PATTERN}|.')", "token", keys
    )
    return f"""(
        SELECT {keys}, (row_number() OVER (PARTITION BY {keys} ORDER BY place) - 1)::INT AS token_no,
            (reached - length(token))::INT AS begin_at, (reached - 1)::INT AS end_at, token
        FROM (SELECT *, sum(length(token)) OVER (PARTITION BY {keys} ORDER BY place) AS reached
              FROM {raw_tokens})
        WHERE regexp_full_match(token, '{WORD}'))"""


def typed_tokens_sql(
    source: str, keys: str, entity_type_expr: str = GAZETTEER_TYPE
) -> str:
    """Select tokens with their ``entity_type`` and a ``starts`` flag on the first of each same-type run."""
    return f"""(
        SELECT *, entity_type IS DISTINCT FROM
            lag(entity_type) OVER (PARTITION BY {keys} ORDER BY token_no) AS starts
        FROM (SELECT *, {entity_type_expr} AS entity_type FROM {tokens_sql(source, keys)}))"""


def mentions_sql(source: str, keys: str, entity_type_expr: str = GAZETTEER_TYPE) -> str:
    """Select the ``mention_no``, ``entity_type``, ``begin_at``, ``end_at`` and ``tag`` of each mention."""
    return f"""(
        SELECT {keys}, mention_no, entity_type, begin_at, end_at,
            substring(text, begin_at + 1, end_at - begin_at + 1) AS tag
        FROM (
            SELECT {keys}, (run - 1)::INT AS mention_no, entity_type,
                min(begin_at) AS begin_at, max(end_at) AS end_at
            FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY {keys} ORDER BY token_no) AS run
                  FROM {typed_tokens_sql(source, keys, entity_type_expr)} WHERE entity_type IS NOT NULL)
            GROUP BY ALL)
        JOIN {source} USING ({keys}))"""


def terms_sql(source: str, passthrough_cols: str, list_expr: str = WORD_TOKENS) -> str:
    """Explode ``list_expr`` (word tokens by default) into one row per lowercased ``term``."""
    return f"(SELECT {passthrough_cols}, {lower_sql(f'unnest({list_expr})')} AS term FROM {source})"


def scores_sql(source: str, keys: str, lexicon: str = "sentiment_lexicon") -> str:
    """Score the source rows against the lexicon, adding ``n_matched``, ``score`` and ``label``."""
    return f"""(
        SELECT * EXCLUDE (matched, total), coalesce(matched, 0) AS n_matched,
            coalesce(total, 0)::BIGINT AS score,
            CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'neutral' END
                AS label
        FROM {source} LEFT JOIN (
            SELECT {keys}, count(*) AS matched, sum(weight) AS total
            FROM {terms_sql(source, keys)} JOIN {lexicon} USING (term)
            GROUP BY ALL) USING ({keys}))"""


def video_top_tags_sql(k: int) -> str:
    """Select each video's ``k`` most frequent tags, with their rank, count and positions."""
    return f"""(
        SELECT doc_id, tag,
            row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, tag)::INT AS tag_rank,
            count(*) AS n, min(chunk_no) AS first_chunk, median(chunk_no::DOUBLE) AS median_chunk
        FROM {TAGS} WHERE doc_id IS NOT NULL
        GROUP BY doc_id, tag QUALIFY tag_rank <= {k})"""


WITH_CHUNKS = f"WITH chunks AS MATERIALIZED {chunks_sql('transcripts')}"
CHUNK_KEYS = "doc_id, chunk_no"
