-- Reported tenders against the tills, per day.
WITH reported AS (
    SELECT tender_type, date, sum(total) AS report_total FROM (SELECT DISTINCT * FROM tender_records) GROUP BY ALL
), names AS (
    SELECT payment_types, min(paid_payment_description) AS name
    FROM valid_payment_types
    WHERE paid_payment_description <> ''
    GROUP BY ALL
), recorded AS (
    SELECT coalesce(name, 'UNKNOWN') AS tender_type, st_transaction_date AS date,
        sum(paid_paid_amount) AS till_total
    FROM current_payments JOIN current_headers USING (transaction_number) LEFT JOIN names USING (payment_types)
    GROUP BY ALL
)
SELECT *, report_total - till_total AS difference,
    CASE WHEN till_total IS NULL THEN 'report_only' WHEN report_total IS NULL THEN 'till_only'
        WHEN abs(difference) * 100 <= abs(till_total) THEN 'match' ELSE 'mismatch' END AS status
FROM reported FULL JOIN recorded USING (tender_type, date)
