-- Receipts that are incomplete or do not add up.
WITH headers AS (
    SELECT transaction_number, st_net_price AS header_net, st_total_paid AS header_paid FROM current_headers
), lines AS (
    SELECT transaction_number, coalesce(sum(stdetail_net_price) FILTER (stdetail_flag_void = 0), 0) AS lines_net
    FROM current_lines
    GROUP BY ALL
), payments AS (
    SELECT transaction_number, sum(paid_paid_amount) AS payments_total FROM current_payments GROUP BY ALL
)
SELECT *, CASE WHEN header_net IS NULL THEN 'no_header' WHEN lines_net IS NULL THEN 'no_lines'
    WHEN payments_total IS NULL THEN 'no_payment' WHEN lines_net <> header_net THEN 'lines_differ'
    WHEN payments_total <> header_paid THEN 'payments_differ' END AS issue
FROM headers FULL JOIN lines USING (transaction_number) FULL JOIN payments USING (transaction_number)
WHERE issue IS NOT NULL
