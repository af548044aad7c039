-- The accepted lines of the budget files, with their origin.
SELECT file_id, landed_at, line_no, f[1] AS store_code, f[2] AS store,
    CASE WHEN regexp_full_match(f[3], '\d\d?/\d\d?/\d{4}') THEN try_strptime(f[3], '%d/%m/%Y')::DATE
        WHEN regexp_full_match(f[3], '\d{4}-\d\d?-\d\d?') THEN try_cast(f[3] AS DATE) END AS date_opened,
    year(date_opened)::VARCHAR AS date_year, month(date_opened)::VARCHAR AS date_month,
    day(date_opened)::VARCHAR AS date_day, dayname(date_opened) AS date_dayname,
    strftime(date_opened, '%W') AS date_weeks,
    nullif(f[4], '')::$exact AS sqm, f[5] AS type_store, f[6] AS location, f[7] AS store_status,
    f[8]::BIGINT AS year, f[9]::BIGINT AS month, abs(f[10]::$exact) AS sales, nullif(f[11], '')::BIGINT AS days,
    abs(apply([nullif(f[12], '')::$exact], $whole)[1]) AS adt, abs(apply([f[13]::$exact], $whole)[1]) AS "at",
    abs(apply([f[14]::$exact], $whole)[1]) AS transaction
FROM report_fields
WHERE starts_with(path, 'budget/') AND date_opened >= $first_day
    AND (f[4] = '' OR regexp_full_match(f[4], $num))
    AND regexp_full_match(f[8], $int) AND regexp_full_match(f[9], $int) AND regexp_full_match(f[10], $num)
    AND (f[11] = '' OR regexp_full_match(f[11], $int)) AND (f[12] = '' OR regexp_full_match(f[12], $num))
    AND regexp_full_match(f[13], $num) AND regexp_full_match(f[14], $num)
