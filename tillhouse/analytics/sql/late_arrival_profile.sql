-- How many days after the sale each feed arrives.
WITH lags(feed, lag_days) AS (
    SELECT 'sales_transactions', st_receiveon - st_transaction_date FROM valid_headers
    UNION ALL SELECT 'daily_table', receiveon - sales_date FROM valid_tickets
    UNION ALL SELECT 'daily_order', dorder_receiveon - sales_date FROM valid_order_lines
    UNION ALL SELECT 'staff_discounts', copy_date::DATE - transaction_date FROM valid_staff_discounts
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS cumulative_share FROM lags
)
SELECT *, count(*) AS row_count FROM ranked GROUP BY ALL
