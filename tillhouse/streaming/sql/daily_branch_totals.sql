-- The totals of the current headers of each branch and day.
SELECT st_branch_id, st_transaction_date, count(*) AS receipts, sum(st_net_price) AS net_sales,
    sum(st_tax) AS tax, sum(st_total_discount) AS discount
FROM current_headers
GROUP BY ALL
