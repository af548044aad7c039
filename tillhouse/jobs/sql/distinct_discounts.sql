-- The distinct records of the daily discounts report.
SELECT DISTINCT * FROM discount_records
