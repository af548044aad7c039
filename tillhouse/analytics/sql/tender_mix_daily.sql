-- Each day's payments by kind of tender.
WITH kinds AS (
    SELECT payment_types, min(paid_types) AS paid_types
    FROM valid_payment_types
    WHERE paid_types <> ''
    GROUP BY ALL
)
SELECT st_transaction_date, paid_types, count(*) AS payments, count(DISTINCT transaction_number) AS receipts,
    sum(paid_paid_amount) AS total, avg(paid_paid_amount) AS average,
    total / nullif(sum(total) OVER (PARTITION BY st_transaction_date), 0) AS share
FROM current_payments LEFT JOIN current_headers USING (transaction_number) LEFT JOIN kinds USING (payment_types)
GROUP BY st_transaction_date, paid_types
