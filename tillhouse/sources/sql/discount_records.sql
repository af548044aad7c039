-- The accepted lines of the daily discounts report.
SELECT f[1] AS discount_type, apply([nullif(f[2], '')::$exact], $whole)[1] AS percent,
    abs(f[3]::BIGINT) AS total, abs(apply([f[4]::$exact], $whole)[1]) AS percent_of_total,
    f[5]::BIGINT AS count, abs(apply([f[6]::$exact], $cents)[1]) AS average,
    if(regexp_full_match(f[7], '\d\d?/\d\d?/\d{4}'), try_strptime(f[7], '%m/%d/%Y')::DATE, NULL) AS date,
    year(date)::VARCHAR AS date_year, month(date)::VARCHAR AS date_month,
    day(date)::VARCHAR AS date_day, dayname(date) AS date_dayname,
    strftime(date, '%W') AS date_weeks
FROM report_fields
WHERE starts_with(path, 'discounts/') AND date >= $first_day
    AND (f[2] = '' OR regexp_full_match(f[2], $num))
    AND regexp_full_match(f[3], $int) AND regexp_full_match(f[4], $num)
    AND regexp_full_match(f[5], $int) AND regexp_full_match(f[6], $num)
