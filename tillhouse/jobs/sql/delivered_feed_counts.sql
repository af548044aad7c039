-- What each extract file gives under its delivery name.
WITH files AS (
    SELECT file_id, string_split(path, '/')[-1][22:] AS target_name,
        CASE WHEN target_name GLOB 'sales_transaction_details_*.txt' THEN 'sales_transaction_details'
            WHEN target_name GLOB 'daily_table_*.txt' THEN 'daily_table' END AS feed
    FROM landing_files
    WHERE starts_with(path, 'pos/')
), fields AS (
    SELECT file_id, line_no, string_split(line, '|') AS f, len(f) >= if(feed = 'daily_table', 12, 18) AS is_whole,
        f[if(feed = 'daily_table', 7, 1)] AS receipt, pattern, is_date,
        regexp_replace(coalesce(f[place], ''), $padding) AS text
    FROM files JOIN landed_data_lines USING (file_id) JOIN checked_fields USING (feed)
), lines AS (
    SELECT file_id, line_no, receipt, bool_and(is_whole AND regexp_full_match(text, pattern)
        AND (NOT is_date OR (try_cast(text AS DATE) >= $first_day) IS TRUE)) AS is_valid
    FROM fields
    GROUP BY ALL
)
SELECT file_id, target_name, feed, count(*) FILTER (is_valid) AS loaded_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows, count(DISTINCT nullif(receipt, '')) FILTER (is_valid) AS receipts
FROM files LEFT JOIN lines USING (file_id)
GROUP BY ALL
