-- The typed order lines.
SELECT * EXCLUDE (extract_date, chargeable) FROM valid_order_lines
