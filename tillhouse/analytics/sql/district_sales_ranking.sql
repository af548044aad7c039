-- Districts ranked within their region by monthly net sales.
WITH stores AS (
    SELECT * FROM store_records
    QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
), monthly AS (
    SELECT date_trunc('month', st_transaction_date)::DATE AS month, region_no, district_no, count(*) AS receipts,
        sum(st_net_price) AS net_sales
    FROM current_headers
    LEFT JOIN valid_branches ON branch_id = st_branch_id
    LEFT JOIN stores ON site_code = branch_sap
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month, region_no ORDER BY net_sales DESC) AS district_rank FROM monthly
