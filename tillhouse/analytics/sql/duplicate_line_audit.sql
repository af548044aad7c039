-- Distinct and repeated raw lines of each growing feed.
WITH lines(feed, line) AS (
    SELECT 'sales_transactions', [*COLUMNS(* EXCLUDE (extract_date))] FROM sales_transactions
    UNION ALL
    SELECT 'sales_transaction_details', [*COLUMNS(* EXCLUDE (extract_date))] FROM sales_transaction_details
    UNION ALL
    SELECT 'paid', [*COLUMNS(* EXCLUDE (extract_date))] FROM paid
    UNION ALL
    SELECT 'daily_table', [*COLUMNS(* EXCLUDE (extract_date))] FROM daily_table
    UNION ALL
    SELECT 'daily_order', [*COLUMNS(* EXCLUDE (extract_date))] FROM daily_order
    UNION ALL
    SELECT 'transaction_types', [*COLUMNS(* EXCLUDE (extract_date))] FROM transaction_types
    UNION ALL
    SELECT 'transaction_times', [*COLUMNS(* EXCLUDE (extract_date))] FROM transaction_times
    UNION ALL
    SELECT 'staff_discounts', [*COLUMNS(* EXCLUDE (extract_date))] FROM staff_discounts
), feeds(feed) AS (
    SELECT unnest(['sales_transactions', 'sales_transaction_details', 'paid', 'daily_table', 'daily_order',
        'transaction_types', 'transaction_times', 'staff_discounts'])
)
SELECT feed, coalesce(sum(copies), 0)::BIGINT AS total_lines, count(copies) AS distinct_lines,
    count(*) FILTER (copies > 1) AS repeated_lines, coalesce(max(copies), 0) AS max_copies
FROM feeds LEFT JOIN (SELECT feed, count(*) AS copies FROM lines GROUP BY feed, line) USING (feed)
GROUP BY feed
