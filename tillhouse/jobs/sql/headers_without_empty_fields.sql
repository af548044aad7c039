-- The raw headers with null for every empty field.
WITH fields AS (SELECT * EXCLUDE (extract_date) FROM sales_transactions)
SELECT CASE WHEN COLUMNS(*) <> '' THEN COLUMNS(*) END FROM fields
