-- The valid staff discounts, typed.
WITH trimmed AS (
    SELECT extract_date, regexp_replace(COLUMNS(* EXCLUDE (extract_date)), $padding) FROM staff_discounts
)
SELECT extract_date, card_no, transaction_number, plu, branch_id, disc_time::DATE AS disc_time,
    flag_void::BIGINT AS flag_void, copy_date::TIMESTAMP AS copy_date, copy_date[12:19] AS copy_date_time,
    transaction_date::DATE AS transaction_date
FROM trimmed
WHERE regexp_full_match(flag_void, $int)
    AND regexp_full_match(COLUMNS(['disc_time', 'copy_date', 'transaction_date']), $stamp)
    AND try_cast(COLUMNS(['disc_time', 'copy_date', 'transaction_date']) AS DATE) >= $first_day
