-- Receipt lines with all order lines of their tickets.
SELECT l.transaction_number, l.stdetail_seq, l.stdetail_qty, l.stdetail_net_price, t.sales_date,
    t.cash_register_id, t.order_id, if(t.order_id IS NULL, h.branch_id, t.branch_id) AS branch_id,
    if(t.order_id IS NULL, l.micros_transaction_number, t.micros_transaction_number)
        AS micros_transaction_number,
    if(o.order_id IS NULL, l.plu, o.plu) AS plu, o.dorder_ordertxt, o.pdisc, o.price, o.dorder_upref,
    o.dorder_receiveon, o.order_idx, o.qty
FROM valid_lines l
LEFT JOIN branch_headers h ON h.transaction_number = l.transaction_number
LEFT JOIN valid_tickets t ON t.transaction_number = l.transaction_number
LEFT JOIN valid_order_lines o ON o.branch_id = t.branch_id AND o.sales_date = t.sales_date
    AND o.cash_register_id = t.cash_register_id AND o.order_id = t.order_id
