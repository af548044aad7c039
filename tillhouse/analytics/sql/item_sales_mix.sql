-- Each product's monthly sales and share.
WITH monthly AS (
    SELECT date_trunc('month', st_transaction_date)::DATE AS month, plu, sum(stdetail_qty) AS quantity,
        sum(stdetail_amount) AS gross_sales, sum(stdetail_discount_amount + stdetail_extradisc_amt) AS discounts,
        sum(stdetail_net_price) AS net_sales
    FROM sold_lines JOIN current_headers USING (transaction_number)
    GROUP BY ALL
)
SELECT *, net_sales / nullif(sum(net_sales) OVER (PARTITION BY month), 0) AS sales_share,
    (SELECT min(item_burui) FROM valid_items i WHERE i.plu = monthly.plu AND item_burui <> '') AS item_burui
FROM monthly
