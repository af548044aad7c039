-- The valid receipt headers, typed. "raw" compares as the delivered fields do, null lowest.
WITH trimmed AS (
    SELECT apply([*COLUMNS(* EXCLUDE (extract_date))], lambda field: coalesce('+' || field, '')) AS raw,
        extract_date, transaction_number, st_branch_id,
        regexp_replace(COLUMNS(* EXCLUDE (extract_date, transaction_number, st_branch_id)), $padding)
    FROM sales_transactions
)
SELECT raw, extract_date, transaction_number, st_branch_id, st_customer_id, card_number,
    st_spending_program_id, st_trans_num_return, st_trans_time, st_store_type,
    COLUMNS(['st_cashier_id', 'st_cash_register_id', 'st_flag_return', 'st_register_return'])::BIGINT,
    COLUMNS(['st_total_discount', 'st_total_paid', 'st_net_price', 'st_tax'])::$exact,
    COLUMNS(['st_transaction_date', 'st_trans_date_return', 'st_receiveon'])::DATE,
    st_transaction_date::TIMESTAMP AS sold_at, st_receiveon::TIMESTAMP AS received_at,
    year(sold_at)::VARCHAR AS st_year, month(sold_at)::VARCHAR AS st_month,
    day(sold_at)::VARCHAR AS st_day, dayname(sold_at) AS st_dayname,
    strftime(sold_at, '%W') AS st_week
FROM trimmed
WHERE regexp_full_match(
        COLUMNS(['st_cashier_id', 'st_cash_register_id', 'st_flag_return', 'st_register_return']), $int)
    AND regexp_full_match(COLUMNS(['st_total_discount', 'st_total_paid', 'st_net_price', 'st_tax']), $num)
    AND regexp_full_match(COLUMNS(['st_transaction_date', 'st_trans_date_return', 'st_receiveon']), $stamp)
    AND try_cast(COLUMNS(['st_transaction_date', 'st_trans_date_return', 'st_receiveon']) AS DATE) >= $first_day
