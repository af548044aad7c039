-- The valid tickets, typed.
WITH trimmed AS (
    SELECT extract_date, transaction_number, cash_register_id, branch_id, micros_transaction_number,
        regexp_replace(COLUMNS(['sales_date', 'order_id', 'receiveon']), $padding)
    FROM daily_table
)
SELECT * REPLACE (sales_date::DATE AS sales_date, order_id::BIGINT AS order_id, receiveon::DATE AS receiveon)
FROM trimmed
WHERE regexp_full_match(order_id, $int)
    AND regexp_full_match(COLUMNS(['sales_date', 'receiveon']), $stamp)
    AND try_cast(COLUMNS(['sales_date', 'receiveon']) AS DATE) >= $first_day
