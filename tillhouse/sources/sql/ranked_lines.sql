-- The raw receipt lines with a list that compares as their fields do, null lowest.
SELECT *, apply([*COLUMNS(* EXCLUDE (extract_date))], lambda field: coalesce('+' || field, '')) AS raw
FROM sales_transaction_details
