"""DuckDB SQL equivalents of selected corpus queries. Input tables must have unique ids."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EMBEDDING_NEAR_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.98
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, partner FROM reachable JOIN links ON reached = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id,
       vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(10, len(words)) AS size FROM benchmark
), item_windows AS (
    SELECT item_id, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS places(place)
    WHERE size > 0
), texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), text_windows AS (
    SELECT doc_id, place, size, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM (
        SELECT doc_id, words, size, unnest(range(1, len(words) - size + 2)) AS place
        FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
    )
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM text_windows JOIN item_windows USING (passage)
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id,
           unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           unnest(string_split({_LOWERCASE_TEXT_SQL}, chr(10))) AS lowered,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, regexp_replace(lowered, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes
    FROM keyed
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""
