-- The accepted lines of the report of sales by store and order type.
SELECT f[2] AS location_name, f[3] AS location_reference, f[4] AS order_type_name,
    abs(f[5]::BIGINT) AS sales_net_vat_after_disc, f[6] AS store_code,
    if(regexp_full_match(f[1], '\d{4}-\d\d?-\d\d?'), try_cast(f[1] AS DATE), NULL) AS date,
    year(date)::VARCHAR AS date_year, month(date)::VARCHAR AS date_month,
    day(date)::VARCHAR AS date_day, dayname(date) AS date_dayname,
    strftime(date, '%W') AS date_weeks
FROM report_fields
WHERE starts_with(path, 'order_types/') AND len(f) >= 6 AND date >= $first_day AND regexp_full_match(f[5], $int)
