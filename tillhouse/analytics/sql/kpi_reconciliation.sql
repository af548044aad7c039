-- Reported sales and checks against the tills, per store and day.
WITH reported AS (
    SELECT store_code, date, sum(net_sales)::DECIMAL(35, 10) AS report_sales, sum(checks)::BIGINT AS report_checks
    FROM (SELECT DISTINCT * FROM kpi_records)
    GROUP BY ALL
), recorded AS (
    SELECT branch_sap AS store_code, st_transaction_date AS date, sum(st_net_price) AS till_sales,
        count(*) AS till_checks
    FROM current_headers JOIN valid_branches ON branch_id = st_branch_id
    WHERE branch_sap <> ''
    GROUP BY ALL
)
SELECT *, report_sales - till_sales AS difference,
    CASE WHEN till_sales IS NULL THEN 'report_only' WHEN report_sales IS NULL THEN 'till_only'
        WHEN abs(difference) * 100 <= abs(till_sales) THEN 'match' ELSE 'mismatch' END AS status
FROM reported FULL JOIN recorded USING (store_code, date)
