-- Each store's monthly sales against its latest budget and forecast.
WITH budgeted AS (
    SELECT store_code, year, month, last(sales ORDER BY landed_at, file_id, line_no) AS budget_sales
    FROM budget_records
    GROUP BY ALL
), expected AS (
    SELECT site AS store_code, year, number AS month,
        last(sales ORDER BY landed_at, file_id, line_no) AS forecast_sales
    FROM forecast_records f
    JOIN range(1, 13) AS months(number) ON lower(f.month) = lower(monthname(make_date(2000, number, 1)))
    GROUP BY site, year, number
), sold AS (
    SELECT branch_sap AS store_code, year(st_transaction_date) AS year, month(st_transaction_date) AS month,
        sum(st_net_price) AS net_sales
    FROM current_headers JOIN valid_branches ON branch_id = st_branch_id
    GROUP BY ALL
)
SELECT * EXCLUDE (net_sales), coalesce(net_sales, 0) AS actual_sales, actual_sales - budget_sales AS variance,
    actual_sales / nullif(budget_sales, 0) AS attainment
FROM budgeted LEFT JOIN expected USING (store_code, year, month) LEFT JOIN sold USING (store_code, year, month)
