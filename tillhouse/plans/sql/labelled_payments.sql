-- Payments with their tender, except tenders of no kind.
SELECT p.transaction_number, p.payment_types, p.paid_paid_amount, m.paid_payment_description, m.paid_types,
    m.card_code, p.seq, m.payment_types IS NOT NULL AS known_type
FROM valid_payments p LEFT JOIN valid_payment_types m ON m.payment_types = p.payment_types
WHERE m.payment_types IS NULL OR m.paid_types <> ''
