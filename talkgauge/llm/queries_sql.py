"""DuckDB statements of what the corpus queries return, where SQL can state it. The tests compare the two."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_FOLD_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER in_text AS last_line,
           [content, lead(content, 1) OVER in_text, lead(content, 2) OVER in_text] AS contents
    FROM filled WINDOW in_text AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_line IS NOT NULL
), later AS (
    SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS line_no, true AS is_removed FROM later
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') AS text,
           count(is_removed) AS n_removed_lines,
           string_agg(line_no, ',' ORDER BY line_no) FILTER (is_removed) AS removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines,
       coalesce(removed_lines, '') AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

RULE_MEASURES = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
               AS content
    FROM numbered QUALIFY len(content) = 8
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

URL_FILTER = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_FOLD_CASE}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""

JACCARD_JOIN = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_FOLD_CASE}), {_WORD}) AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(4, n_words)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""
