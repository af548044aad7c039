-- Per extract, the receipts whose lines it holds while a companion feed delivered them only in another.
WITH loaded AS (
    SELECT DISTINCT extract_date, transaction_number FROM valid_lines WHERE transaction_number <> ''
), delivered(feed, transaction_number, extracts) AS (
    SELECT 'sales_transactions', transaction_number, list(extract_date) FROM valid_headers GROUP BY ALL
    UNION ALL SELECT 'daily_table', transaction_number, list(extract_date) FROM valid_tickets GROUP BY ALL
    UNION ALL SELECT 'transaction_types', transaction_number, list(extract_date) FROM valid_service_types GROUP BY ALL
)
SELECT extract_date, feed, count(*) AS shared_receipts,
    count(*) FILTER (NOT list_contains(extracts, extract_date)) AS split_receipts,
    split_receipts / shared_receipts AS split_share
FROM loaded JOIN delivered USING (transaction_number)
GROUP BY extract_date, feed
