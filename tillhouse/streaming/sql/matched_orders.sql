-- Tickets with the chargeable order lines that were received within seven days of them.
SELECT * EXCLUDE (extract_date, order_idx, qty, chargeable)
FROM valid_tickets JOIN valid_order_lines USING (branch_id, sales_date, cash_register_id, order_id)
WHERE chargeable AND abs(receiveon - dorder_receiveon) <= 7
