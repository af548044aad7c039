-- Pairs of receipt line and order line whose prices agree, or differ by an extra discount.
WITH ticket_orders AS (
    SELECT t.transaction_number, t.order_id, coalesce(o.plu, 'SCCRM01') AS plu, o.price
    FROM valid_tickets t
    LEFT JOIN (SELECT * FROM valid_order_lines WHERE plu <> '') o
        USING (branch_id, sales_date, cash_register_id, order_id)
    WHERE o.plu IS NULL OR o.chargeable
), pairs AS (
    SELECT transaction_number, stdetail_seq, plu, order_id, stdetail_net_price, stdetail_extradisc_amt,
        if(plu = 'SCCRM01', stdetail_net_price, price) AS price
    FROM valid_lines JOIN ticket_orders USING (transaction_number, plu)
)
SELECT * FROM pairs
WHERE stdetail_net_price = price
    OR (stdetail_net_price <> 0 AND price <> 0 AND stdetail_net_price < price AND stdetail_extradisc_amt <> 0)
