-- The five products with the highest net sales in each branch.
SELECT st_branch_id, plu, sum(stdetail_net_price) AS net_sales, sum(stdetail_qty) AS quantity,
    count(DISTINCT transaction_number) AS receipts,
    row_number() OVER (PARTITION BY st_branch_id ORDER BY net_sales DESC, plu) AS item_rank
FROM sold_lines JOIN current_headers USING (transaction_number)
WHERE st_branch_id <> ''
GROUP BY st_branch_id, plu
QUALIFY item_rank <= 5
