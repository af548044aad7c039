-- The accepted lines of the item sales mix report.
SELECT f[1] AS item, f[2] AS family_group, f[3] AS major_group,
    if(regexp_full_match(f[4], '[0-9]{1,18}'), f[4], NULL)::BIGINT AS gross_sales,
    abs(f[5]::BIGINT) AS item_discounts, f[6]::BIGINT AS sales_less_item_disc,
    apply([f[7]::$exact], $cents)[1] AS percent_sales, apply([f[8]::$exact], $whole)[1] AS qty_sold,
    apply([f[9]::$exact], $cents)[1] AS percent_qty_sold, apply([f[10]::$exact], $cents)[1] AS average_price,
    if(regexp_full_match(f[11], '\d\d?/\d\d?/\d{4}'), try_strptime(f[11], '%m/%d/%Y')::DATE, NULL) AS date,
    year(date)::VARCHAR AS date_year, month(date)::VARCHAR AS date_month,
    day(date)::VARCHAR AS date_day, dayname(date) AS date_dayname,
    strftime(date, '%W') AS date_weeks
FROM report_fields
WHERE starts_with(path, 'sales_mix/') AND date >= $first_day
    AND regexp_full_match(f[5], $int) AND regexp_full_match(f[6], $int)
    AND list_bool_and(apply(f[7:10], lambda field: regexp_full_match(field, $num)))
