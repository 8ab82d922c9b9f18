"""DuckDB queries for the parts of the results expressible in SQL, run on views named after the input tables."""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM places
),
repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS covered
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT covered) FROM repeated r WHERE r.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counts"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable GROUP BY vec_id"""
