-- The documents that chains of similarity 0.8 on five-word shingles connect. Ids are taken to be unique.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(apply(
        range(greatest(len(words) - 4, sign(len(words)))),
        lambda first: array_to_string(words[first + 1:first + 5], ' '))) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT origin, other FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, len(shingles) AS n_shingles, min(reached.doc_id) AS component_id, count(*) AS component_size
FROM reached JOIN sets ON sets.doc_id = origin
GROUP BY ALL
