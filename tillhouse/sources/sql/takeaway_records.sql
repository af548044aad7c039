-- The accepted lines of the take-away fee report.
SELECT abs(f[2]::BIGINT) AS discount_total, f[3] AS family_group_name,
    abs(f[4]::BIGINT) AS gross_sales_after_disc, f[5] AS location_name, f[6]::BIGINT AS location_reference,
    f[7] AS menu_item_name, f[8] AS order_type_name, abs(f[9]::BIGINT) AS sales_count,
    abs(f[10]::BIGINT) AS sales_total, f[11] AS store_code,
    if(regexp_full_match(f[1], '\d{4}-\d\d?-\d\d?'), try_cast(f[1] AS DATE), NULL) AS date,
    year(date)::VARCHAR AS date_year, month(date)::VARCHAR AS date_month,
    day(date)::VARCHAR AS date_day, dayname(date) AS date_dayname,
    strftime(date, '%W') AS date_weeks
FROM report_fields
WHERE starts_with(path, 'takeaway/') AND len(f) >= 11 AND date >= $first_day
    AND list_bool_and(apply([f[2], f[4], f[6], f[9], f[10]], lambda field: regexp_full_match(field, $int)))
