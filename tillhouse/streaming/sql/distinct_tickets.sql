-- Each distinct raw ticket line.
SELECT DISTINCT * EXCLUDE (extract_date) FROM daily_table
