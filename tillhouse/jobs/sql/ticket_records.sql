-- The distinct valid lines of the ticket files, typed.
WITH lines AS (
    SELECT DISTINCT string_split(line, '|') AS f
    FROM landed_data_lines
    WHERE starts_with(path, 'pos/') AND contains(file_name, '_daily_table_')
), trimmed AS (
    SELECT regexp_replace(f[1], $padding) AS sales_date, f[2] AS cash_register_id,
        regexp_replace(f[3], $padding) AS order_id, f[7] AS transaction_number, f[10] AS branch_id,
        regexp_replace(f[11], $padding) AS receiveon, f[12] AS micros_transaction_number
    FROM lines
    WHERE len(f) >= 12
)
SELECT * REPLACE (sales_date::DATE AS sales_date, order_id::BIGINT AS order_id, receiveon::DATE AS receiveon)
FROM trimmed
WHERE regexp_full_match(order_id, $int)
    AND regexp_full_match(COLUMNS(['sales_date', 'receiveon']), $stamp)
    AND try_cast(COLUMNS(['sales_date', 'receiveon']) AS DATE) >= $first_day
