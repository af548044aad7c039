-- Service types with the till actions of their receipt, except actions of no kind.
SELECT transaction_number, dtype, sales_date, timetrans, datetime_trans, type_trans
FROM valid_service_types LEFT JOIN valid_till_actions USING (transaction_number)
WHERE timetrans IS NULL OR type_trans <> ''
