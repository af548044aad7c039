-- The sales fact as exported.
WITH ordered AS (
    SELECT DISTINCT l.* EXCLUDE (raw, extract_date, micros_transaction_number),
        if(o.order_id IS NULL, l.micros_transaction_number, o.micros_transaction_number)
            AS micros_transaction_number,
        h.st_transaction_date, h.st_year, h.st_month, h.st_day, h.st_dayname, h.st_week,
        if(o.order_id IS NULL, h.branch_id, o.branch_id) AS branch_id, o.sales_date, o.cash_register_id,
        o.order_id, o.pdisc, o.price, o.dorder_receiveon,
        if(o.order_id IS NOT NULL AND o.pdisc IS NULL, '', o.dorder_ordertxt) AS dorder_ordertxt,
        if(o.order_id IS NOT NULL AND o.pdisc IS NULL, '', o.dorder_upref) AS dorder_upref
    FROM valid_lines l
    LEFT JOIN branch_headers h ON h.transaction_number = l.transaction_number
    LEFT JOIN order_ticket_fact o ON o.transaction_number = l.transaction_number AND o.plu = l.plu
), service AS (
    SELECT *
    FROM (SELECT DISTINCT transaction_number, dtype, sales_date FROM valid_service_types)
    LEFT JOIN valid_till_actions USING (transaction_number)
    WHERE timetrans IS NULL OR type_trans <> ''
)
SELECT f.* REPLACE (coalesce(s.sales_date, f.sales_date) AS sales_date), s.dtype, s.timetrans,
    s.datetime_trans, s.type_trans, d.disc_time IS NOT NULL AS part_disc, d.disc_time, d.flag_void,
    d.copy_date::DATE AS copy_date, d.copy_date_time, d.transaction_date
FROM ordered f
LEFT JOIN valid_staff_discounts d USING (transaction_number, plu, branch_id)
LEFT JOIN service s ON s.transaction_number = f.transaction_number
WHERE s.transaction_number IS NULL OR s.dtype <> ''
