-- The receipts of each branch and day.
SELECT st_branch_id, st_transaction_date, branch_name, count(*) AS receipts,
    count(*) FILTER (st_flag_return = 1) AS return_receipts, sum(st_net_price) AS net_sales, sum(st_tax) AS tax,
    sum(st_total_discount) AS discount, sum(st_total_paid) AS total_paid, avg(st_net_price) AS average_receipt
FROM current_headers LEFT JOIN valid_branches ON branch_id = st_branch_id
GROUP BY ALL
