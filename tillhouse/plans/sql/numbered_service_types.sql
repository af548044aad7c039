-- The timed service types that name a receipt.
SELECT * FROM timed_service_types WHERE transaction_number <> ''
