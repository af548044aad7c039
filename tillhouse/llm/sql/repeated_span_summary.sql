-- What remains of each document without the 50-byte strings that a smaller id has. Ids are taken to be unique.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), windows AS (
    SELECT doc_id, unnest(range(octet_length(data))) AS place,
        unnest(apply(range(octet_length(data)), lambda first: data[first + 1:first + 50])) AS bytes
    FROM texts
), judged AS (
    SELECT *, octet_length(bytes) = 50 AND min(doc_id) OVER (PARTITION BY bytes) < doc_id AS repeats FROM windows
), covered AS (
    SELECT doc_id, place, bytes[1:1] AS byte, bool_or(repeats) OVER (ordered ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (ordered ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW ordered AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
