-- The versions of each site's entry in the store lists.
WITH kept AS (
    SELECT site_code, landed_at,
        struct_pack(*COLUMNS(lambda name: name NOT IN ('site_code', 'landed_at', 'file_id', 'line_no')
            AND NOT starts_with(name, 'opening_date_'))) AS store
    FROM store_records
    WHERE site_code <> ''
    QUALIFY row_number() OVER (PARTITION BY site_code, landed_at ORDER BY file_id DESC, line_no DESC) = 1
), compared AS (
    SELECT *, store IS DISTINCT FROM lag(store) OVER (PARTITION BY site_code ORDER BY landed_at) AS is_new FROM kept
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY site_code ORDER BY landed_at)::BIGINT AS version FROM compared
), versions AS (
    SELECT site_code, version, store, min(landed_at) AS valid_from, count(*) AS revisions FROM numbered GROUP BY ALL
)
SELECT site_code, version, valid_from, lead(valid_from) OVER (PARTITION BY site_code ORDER BY version) AS valid_to,
    revisions, store.*
FROM versions
