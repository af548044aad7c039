-- The valid till actions, typed.
WITH trimmed AS (
    SELECT extract_date, regexp_replace(COLUMNS(* EXCLUDE (extract_date)), $padding) FROM transaction_times
)
SELECT extract_date, transaction_number, type_trans,
    (trans_date || ' ' || timetrans)::TIMESTAMP AS datetime_trans,
    if(timetrans LIKE '%.000000000', timetrans[:8], timetrans[:15]) AS timetrans
FROM trimmed
WHERE regexp_full_match(trans_date, $day) AND try_cast(trans_date AS DATE) >= $first_day
    AND regexp_full_match(timetrans, $clock)
