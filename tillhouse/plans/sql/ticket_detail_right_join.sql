-- Every receipt line with its tickets.
SELECT l.transaction_number, l.stdetail_seq, l.plu, l.stdetail_qty, l.stdetail_net_price,
    if(t.order_id IS NULL, l.micros_transaction_number, t.micros_transaction_number)
        AS micros_transaction_number,
    t.sales_date, t.cash_register_id, t.order_id, t.branch_id, t.order_id IS NOT NULL AS has_ticket
FROM valid_tickets t RIGHT JOIN valid_lines l ON l.transaction_number = t.transaction_number
