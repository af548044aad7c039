-- Matches and leftovers of tickets and order lines.
SELECT CASE WHEN o.pdisc IS NULL THEN 'ticket_only' WHEN t.receiveon IS NULL THEN 'order_only'
        ELSE 'both' END AS side,
    transaction_number, sales_date, cash_register_id, order_id, branch_id, micros_transaction_number, plu,
    dorder_ordertxt, pdisc, price, dorder_upref, dorder_receiveon, order_idx, qty
FROM valid_tickets t FULL JOIN valid_order_lines o USING (branch_id, sales_date, cash_register_id, order_id)
