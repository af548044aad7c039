-- The valid payments, typed. "raw" compares as the delivered fields do, null lowest.
WITH trimmed AS (
    SELECT apply([*COLUMNS(* EXCLUDE (extract_date))], lambda field: coalesce('+' || field, '')) AS raw,
        extract_date, transaction_number,
        regexp_replace(COLUMNS(['payment_types', 'seq', 'paid_paid_amount']), $padding)
    FROM paid
)
SELECT raw, extract_date, transaction_number, COLUMNS(['payment_types', 'seq'])::BIGINT,
    paid_paid_amount::$exact AS paid_paid_amount
FROM trimmed
WHERE regexp_full_match(COLUMNS(['payment_types', 'seq']), $int) AND regexp_full_match(paid_paid_amount, $num)
