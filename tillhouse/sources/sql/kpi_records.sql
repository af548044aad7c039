-- The accepted lines of the report of key figures by store and date.
SELECT f[1] AS store_code, nullif(f[2], '') AS location, abs(apply([f[4]::$exact], $whole)[1]) AS net_sales,
    f[5]::BIGINT AS prep_cost, f[6]::BIGINT::DOUBLE AS labor_cost, f[7]::BIGINT AS margin,
    f[8]::BIGINT AS fc_percent, f[9]::BIGINT AS lc_percent, f[10]::BIGINT AS checks,
    abs(apply([f[11]::$exact], $cents)[1]) AS per_check, abs(f[12]::BIGINT) AS voids,
    if(regexp_full_match(f[3], '\d\d?-\d\d?-\d{4}'), try_strptime(f[3], '%m-%d-%Y')::DATE, NULL) AS date,
    year(date)::VARCHAR AS date_year, month(date)::VARCHAR AS date_month,
    day(date)::VARCHAR AS date_day, dayname(date) AS date_dayname,
    strftime(date, '%W') AS date_weeks
FROM report_fields
WHERE starts_with(path, 'kpi/') AND date >= $first_day
    AND list_bool_and(apply(f[5:10], lambda field: regexp_full_match(field, $int)))
    AND regexp_full_match(f[4], $num) AND regexp_full_match(f[11], $num) AND regexp_full_match(f[12], $int)
