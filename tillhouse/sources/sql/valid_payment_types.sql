-- The valid rows of the payment type master, typed.
WITH trimmed AS (SELECT regexp_replace(COLUMNS(*), $padding) FROM payment_type_master)
SELECT payment_types::BIGINT AS payment_types, paid_payment_description, paid_types, card_code
FROM trimmed
WHERE regexp_full_match(COLUMNS(['payment_types', 'seq']), $int)
