-- Totals overall and by year, month, week and weekday.
SELECT CASE grouping(st_year, st_month, st_week, st_dayname)
        WHEN 15 THEN 'total' WHEN 7 THEN 'year' WHEN 3 THEN 'month' WHEN 5 THEN 'week' ELSE 'weekday' END AS level,
    st_year, st_month, st_week, st_dayname, count(*) AS receipts,
    count(DISTINCT nullif(st_customer_id, '')) AS customers, sum(st_net_price) AS net_sales, sum(st_tax) AS tax,
    sum(st_total_discount) AS discount
FROM current_headers
GROUP BY GROUPING SETS ((), (st_year), (st_year, st_month), (st_year, st_week), (st_dayname))
HAVING count(*) > 0
