-- Every invalid row of the feeds, with the first field that fails.
WITH delivered(feed, extract_date, f) AS (
    SELECT 'sales_transactions', extract_date, [*COLUMNS(* EXCLUDE (extract_date))] FROM sales_transactions
    UNION ALL
    SELECT 'sales_transaction_details', extract_date, [*COLUMNS(* EXCLUDE (extract_date))]
    FROM sales_transaction_details
    UNION ALL
    SELECT 'paid', extract_date, [*COLUMNS(* EXCLUDE (extract_date))] FROM paid
    UNION ALL
    SELECT 'daily_table', extract_date, [*COLUMNS(* EXCLUDE (extract_date))] FROM daily_table
    UNION ALL
    SELECT 'daily_order', extract_date, [*COLUMNS(* EXCLUDE (extract_date))] FROM daily_order
    UNION ALL
    SELECT 'transaction_types', extract_date, [*COLUMNS(* EXCLUDE (extract_date))] FROM transaction_types
    UNION ALL
    SELECT 'transaction_times', extract_date, [*COLUMNS(* EXCLUDE (extract_date))] FROM transaction_times
    UNION ALL
    SELECT 'staff_discounts', extract_date, [*COLUMNS(* EXCLUDE (extract_date))] FROM staff_discounts
    UNION ALL
    SELECT 'branches', NULL, [*COLUMNS(*)] FROM branches
    UNION ALL
    SELECT 'payment_type_master', NULL, [*COLUMNS(*)] FROM payment_type_master
), numbered AS (
    SELECT *, row_number() OVER () AS row_id,
        array_to_string(apply(f, lambda field: coalesce(field, '')), '|') AS raw_line
    FROM delivered
), fields AS (
    SELECT row_id, feed, extract_date, raw_line, place, name, pattern, is_date, f[place] AS raw,
        regexp_replace(coalesce(raw, ''), $padding) AS text
    FROM numbered JOIN checked_fields USING (feed)
)
SELECT feed, first(name ORDER BY place) AS bad_column, first(raw ORDER BY place) AS bad_value,
    count(*) AS bad_fields, raw_line, extract_date
FROM fields
WHERE NOT regexp_full_match(text, pattern) OR (is_date AND (try_cast(text AS DATE) >= $first_day) IS NOT TRUE)
GROUP BY row_id, feed, raw_line, extract_date
