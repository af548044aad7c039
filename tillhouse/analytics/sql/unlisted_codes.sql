-- Codes that a feed uses and its master lacks.
WITH used(master, feed, code, extract_date) AS (
    SELECT 'branches', 'sales_transactions', st_branch_id, extract_date FROM valid_headers
    UNION ALL SELECT 'item_master', 'sales_transaction_details', plu, extract_date FROM valid_lines
    UNION ALL SELECT 'payment_type_master', 'paid', payment_types::VARCHAR, extract_date FROM valid_payments
), listed(master, code) AS (
    SELECT 'branches', branch_id FROM valid_branches
    UNION ALL SELECT 'item_master', plu FROM valid_items
    UNION ALL SELECT 'payment_type_master', payment_types::VARCHAR FROM valid_payment_types
)
SELECT master, feed, code, count(*) AS feed_rows, min(extract_date) AS first_extract,
    max(extract_date) AS last_extract
FROM used ANTI JOIN listed USING (master, code)
WHERE code <> ''
GROUP BY ALL
