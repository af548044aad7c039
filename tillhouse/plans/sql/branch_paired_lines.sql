-- Receipt lines joined to the pairs of header and order line of one branch. A row stands for one copy per
-- header, whose dates it lists.
WITH branch_days AS (
    SELECT branch_id, list(st_transaction_date) AS header_dates FROM branch_headers GROUP BY ALL
), pairs AS (
    SELECT o.*, header_dates FROM ticketed_order_lines o JOIN branch_days USING (branch_id)
    UNION ALL BY NAME
    SELECT transaction_number, branch_id, [st_transaction_date] AS header_dates
    FROM branch_headers ANTI JOIN ticketed_order_lines USING (branch_id)
), paired AS (
    SELECT l.* EXCLUDE (raw, extract_date, plu, micros_transaction_number),
        if(p.order_id IS NULL, l.plu, p.plu) AS plu,
        if(p.order_id IS NULL, l.micros_transaction_number, p.micros_transaction_number)
            AS micros_transaction_number,
        p.* EXCLUDE (transaction_number, plu, micros_transaction_number, sales_date),
        coalesce(s.sales_date, p.sales_date) AS sales_date, s.dtype, s.timetrans, s.datetime_trans, s.type_trans
    FROM valid_lines l
    LEFT JOIN pairs p ON p.transaction_number = l.transaction_number
    LEFT JOIN (SELECT DISTINCT * FROM numbered_service_types) s ON s.transaction_number = l.transaction_number
)
SELECT f.* REPLACE (coalesce(f.header_dates, [NULL]) AS header_dates), 1::BIGINT AS sbu,
    d.disc_time IS NOT NULL AS part_disc, d.disc_time, d.flag_void, d.copy_date, d.copy_date_time,
    d.transaction_date
FROM paired f LEFT JOIN valid_staff_discounts d USING (transaction_number, plu, branch_id)
