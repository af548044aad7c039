-- The valid service type records, typed.
WITH trimmed AS (
    SELECT extract_date, regexp_replace(COLUMNS(* EXCLUDE (extract_date)), $padding) FROM transaction_types
)
SELECT * REPLACE (sales_date::DATE AS sales_date)
FROM trimmed
WHERE regexp_full_match(sales_date, $day) AND try_cast(sales_date AS DATE) >= $first_day
