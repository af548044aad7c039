-- The accepted lines of the daily tender report.
SELECT f[1] AS tender_type, f[2]::$exact AS total, f[3]::$exact AS percent_of_total, f[4]::BIGINT AS count,
    f[5]::$exact AS average,
    if(regexp_full_match(f[6], '\d\d?/\d\d?/\d{4}'), try_strptime(f[6], '%m/%d/%Y')::DATE, NULL) AS date,
    year(date)::VARCHAR AS date_year, month(date)::VARCHAR AS date_month,
    day(date)::VARCHAR AS date_day, dayname(date) AS date_dayname,
    strftime(date, '%W') AS date_weeks
FROM report_fields
WHERE starts_with(path, 'tenders/') AND date >= $first_day
    AND regexp_full_match(f[2], $num) AND regexp_full_match(f[3], $num)
    AND regexp_full_match(f[4], $int) AND regexp_full_match(f[5], $num)
