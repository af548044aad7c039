-- The main sales fact of each extract on its own.
WITH ticket_orders AS (
    SELECT t.*, if(o.pdisc IS NULL, 'SCCRM01', o.plu) AS plu, o.dorder_ordertxt, o.pdisc, o.price,
        o.dorder_upref, o.dorder_receiveon
    FROM valid_tickets t
    LEFT JOIN valid_order_lines o USING (extract_date, branch_id, sales_date, cash_register_id, order_id)
    WHERE o.pdisc IS NULL OR o.chargeable
), service AS (
    SELECT * FROM valid_service_types LEFT JOIN valid_till_actions USING (extract_date, transaction_number)
    WHERE transaction_number <> '' AND (timetrans IS NULL OR type_trans <> '')
), ordered AS (
    SELECT l.* EXCLUDE (raw, micros_transaction_number),
        if(o.order_id IS NULL, l.micros_transaction_number, o.micros_transaction_number)
            AS micros_transaction_number,
        h.st_transaction_date, h.st_year, h.st_month, h.st_day, h.st_dayname, h.st_week,
        if(o.order_id IS NULL, h.branch_id, o.branch_id) AS branch_id,
        coalesce(s.sales_date, o.sales_date) AS sales_date, o.cash_register_id, o.order_id, o.dorder_ordertxt,
        o.pdisc, o.price, o.dorder_upref, o.dorder_receiveon, s.dtype, s.timetrans, s.datetime_trans, s.type_trans
    FROM valid_lines l
    LEFT JOIN branch_headers h USING (extract_date, transaction_number)
    LEFT JOIN ticket_orders o USING (extract_date, transaction_number, plu)
    LEFT JOIN service s USING (extract_date, transaction_number)
), discounted AS (
    SELECT DISTINCT f.*, d.disc_time IS NOT NULL AS part_disc, d.disc_time, d.flag_void, d.copy_date,
        d.copy_date_time, d.transaction_date
    FROM ordered f LEFT JOIN valid_staff_discounts d USING (extract_date, transaction_number, plu, branch_id)
)
SELECT * EXCLUDE (dorder_receiveon) FROM discounted
