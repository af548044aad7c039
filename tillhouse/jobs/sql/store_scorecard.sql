-- Each store's monthly figures from three reports.
WITH figures AS (
    SELECT store_code, date_trunc('month', date)::DATE AS month,
        sum(COLUMNS(['net_sales', 'prep_cost', 'margin', 'checks']))::BIGINT, sum(labor_cost) AS labor_cost
    FROM (SELECT DISTINCT * FROM kpi_records)
    GROUP BY ALL
), by_type AS (
    SELECT store_code, date_trunc('month', date)::DATE AS month, order_type_name,
        sum(sales_net_vat_after_disc) AS sales
    FROM (SELECT DISTINCT * FROM order_type_records)
    GROUP BY ALL
), types AS (
    SELECT store_code, month, sum(sales)::BIGINT AS order_type_sales,
        first(order_type_name ORDER BY sales DESC, order_type_name) AS top_order_type
    FROM by_type
    GROUP BY ALL
), fees AS (
    SELECT store_code, date_trunc('month', date)::DATE AS month, sum(sales_total)::BIGINT AS takeaway_fees
    FROM (SELECT DISTINCT * FROM takeaway_records)
    GROUP BY ALL
), stores AS (
    SELECT site_code AS store_code, store_name, region_name, district_name FROM store_records
    QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, margin / nullif(net_sales, 0) AS margin_share
FROM figures
FULL JOIN types USING (store_code, month)
FULL JOIN fees USING (store_code, month)
LEFT JOIN stores USING (store_code)
