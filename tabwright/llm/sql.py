"""Simple DuckDB SQL reference implementations used to validate the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_EXPR = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DUPLICATES = f"""
WITH lowered AS (SELECT doc_id, {_LOWERCASE_TEXT_EXPR} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH worded AS MATERIALIZED (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM items WHERE size > 0
), phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM worded, (SELECT DISTINCT size FROM items WHERE size > 0)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (phrase)
), counted AS (
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
)
SELECT doc_id, n_words, n_hit, n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM counted
"""
