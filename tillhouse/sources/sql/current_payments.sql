-- The latest valid version of each payment.
SELECT * FROM valid_payments
WHERE transaction_number <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_number, seq ORDER BY extract_date DESC, raw DESC) = 1
