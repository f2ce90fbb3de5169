"""Brute-force DuckDB reference SQL giving the expected results of selected queries with default parameters."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other, common = a.size AND common = b.size AS is_copy
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 5 * common >= 4 * (a.size + b.size - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
),
classes AS (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
SELECT doc_id, class_id, count(other) AS n_links, 1 + count(*) FILTER (is_copy) AS n_copies, doc_id = class_id AS kept
FROM classes LEFT JOIN links USING (doc_id) GROUP BY doc_id, class_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM quantised q JOIN quantised r ON q.vec_id <> r.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
beginnings(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM beginnings, letters WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
walked AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6) AS removed_at
    FROM judged, beginnings, range(1, 6) steps(step) WHERE length(filter_order) = 5
),
counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
        count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM walked GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
