"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

from shoptrail.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN

EXACT_DUPLICATES = f"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '{WHITESPACE_PATTERN}', '', 'g') AS content
    FROM documents)"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS found FROM documents)),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words),
repeats AS (
    SELECT doc_id, place, word,
        len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])) AS shingle
    FROM texts),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size"""
