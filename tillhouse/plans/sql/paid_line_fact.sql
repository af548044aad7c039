-- Payments with all rows of the exported sales fact for their receipt.
SELECT * EXCLUDE (seq, known_type) REPLACE (
    if(known_type, paid_payment_description, '') AS paid_payment_description,
    if(known_type, paid_types, '') AS paid_types,
    if(known_type, card_code, '') AS card_code)
FROM labelled_payments LEFT JOIN sales_detail_fact_export USING (transaction_number)
