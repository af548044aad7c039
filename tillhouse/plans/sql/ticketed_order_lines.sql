-- Chargeable order lines with their tickets, if any.
SELECT o.* EXCLUDE (extract_date, chargeable), t.transaction_number, t.micros_transaction_number
FROM valid_order_lines o LEFT JOIN valid_tickets t USING (branch_id, sales_date, cash_register_id, order_id)
WHERE o.chargeable
