-- One row per receipt, with what the other feeds say about it.
WITH sold AS (
    SELECT transaction_number, count(*) AS lines, sum(stdetail_qty) AS qty, sum(stdetail_net_price) AS net
    FROM current_lines
    WHERE stdetail_flag_void = 0
    GROUP BY ALL
), settled AS (
    SELECT transaction_number, count(*) AS times, sum(paid_paid_amount) AS total,
        first(payment_types ORDER BY abs(paid_paid_amount) DESC, seq) AS main_payment_type
    FROM current_payments
    GROUP BY ALL
), ordered AS (
    SELECT DISTINCT transaction_number, branch_id, sales_date, cash_register_id, order_id, order_idx
    FROM valid_tickets JOIN valid_order_lines USING (branch_id, sales_date, cash_register_id, order_id)
)
SELECT h.transaction_number, st_transaction_date, st_branch_id, branch_sap, st_cashier_id, st_customer_id,
    st_flag_return, st_net_price, st_tax, st_total_discount, st_total_paid, coalesce(lines, 0) AS line_count,
    coalesce(qty, 0) AS quantity, coalesce(net, 0) AS lines_net, coalesce(times, 0) AS payments,
    coalesce(total, 0) AS payments_total, main_payment_type,
    (SELECT count(*) FROM ordered WHERE transaction_number = h.transaction_number) AS order_lines,
    (SELECT min(dtype) FROM valid_service_types WHERE transaction_number = h.transaction_number AND dtype <> '')
        AS dtype,
    (SELECT min(datetime_trans) FROM valid_till_actions
        WHERE transaction_number = h.transaction_number AND type_trans <> '') AS first_action_at,
    EXISTS (SELECT 1 FROM valid_staff_discounts WHERE transaction_number = h.transaction_number AND flag_void = 0)
        AS staff_discount
FROM current_headers h
LEFT JOIN sold USING (transaction_number)
LEFT JOIN settled USING (transaction_number)
LEFT JOIN valid_branches ON branch_id = st_branch_id
