-- Payments with the lines of their receipt, without zero payments of a known tender.
SELECT * EXCLUDE (seq, known_type, raw, extract_date)
FROM labelled_payments LEFT JOIN valid_lines USING (transaction_number)
WHERE paid_paid_amount <> 0 OR NOT known_type
