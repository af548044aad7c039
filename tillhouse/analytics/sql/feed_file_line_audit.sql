-- The lines of the raw feed files that are short, invalid or repaired.
WITH lines AS (
    SELECT *, string_split(line, '|') AS f,
        CASE WHEN contains(file_name, '_sales_transaction_details_') THEN 'sales_transaction_details'
            WHEN contains(file_name, '_daily_table_') THEN 'daily_table' END AS feed
    FROM landed_data_lines
    WHERE starts_with(path, 'pos/') AND feed IS NOT NULL
), failures AS (
    SELECT file_id, line_no, first(name ORDER BY place) AS first_failure
    FROM (SELECT *, regexp_replace(f[place], $padding) AS text FROM lines JOIN checked_fields USING (feed))
    WHERE NOT regexp_full_match(text, pattern) OR (is_date AND (try_cast(text AS DATE) >= $first_day) IS NOT TRUE)
    GROUP BY ALL
)
SELECT file_id, line_no, feed,
    CASE WHEN len(f) < if(feed = 'daily_table', 12, 18) THEN 'short'
        WHEN first_failure IS NOT NULL THEN 'invalid' WHEN dropped_bytes > 0 THEN 'repaired' END AS outcome,
    if(outcome = 'invalid', first_failure, NULL) AS bad_column, dropped_bytes, line AS line_text
FROM lines LEFT JOIN failures USING (file_id, line_no)
WHERE outcome IS NOT NULL
