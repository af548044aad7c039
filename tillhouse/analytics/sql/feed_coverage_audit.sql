-- How many of each day's receipts the companion feeds cover.
WITH ordered_tickets AS (
    SELECT * FROM valid_tickets
    SEMI JOIN valid_order_lines USING (branch_id, sales_date, cash_register_id, order_id)
), covered AS (
    SELECT st_transaction_date,
        st_branch_id IN (SELECT branch_id FROM valid_branches) AS with_branch,
        transaction_number IN (SELECT transaction_number FROM valid_lines) AS with_lines,
        transaction_number IN (SELECT transaction_number FROM valid_payments) AS with_payment,
        transaction_number IN (SELECT transaction_number FROM valid_tickets) AS with_ticket,
        transaction_number IN (SELECT transaction_number FROM ordered_tickets) AS with_order,
        transaction_number IN (SELECT transaction_number FROM valid_service_types) AS with_type,
        transaction_number IN (SELECT transaction_number FROM valid_till_actions) AS with_time
    FROM current_headers
)
SELECT st_transaction_date, count(*) AS receipts, count(CASE WHEN COLUMNS('with_') THEN 1 END),
    count(*) FILTER (with_branch AND with_lines AND with_payment AND with_ticket AND with_order AND with_type
        AND with_time) AS complete
FROM covered
GROUP BY st_transaction_date
