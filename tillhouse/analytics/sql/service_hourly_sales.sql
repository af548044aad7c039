-- Receipts and sales by service type, weekday and hour.
WITH receipts AS (
    SELECT st_dayname, st_net_price,
        (SELECT min(dtype) FROM valid_service_types s
            WHERE s.transaction_number = h.transaction_number AND dtype <> '') AS dtype,
        (SELECT hour(min(datetime_trans)) FROM valid_till_actions a
            WHERE a.transaction_number = h.transaction_number AND type_trans <> '') AS hour
    FROM current_headers h
)
SELECT dtype, st_dayname, hour, count(*) AS receipts, sum(st_net_price) AS net_sales FROM receipts GROUP BY ALL
