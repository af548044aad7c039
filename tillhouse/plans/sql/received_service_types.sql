-- Distinct service type records that name a receipt and are not marked as never received.
SELECT DISTINCT transaction_number, dtype, sales_date
FROM valid_service_types
WHERE transaction_number <> '' AND coalesce(receiveon, '') <> 'NULL'
