-- The latest version of every receipt's header.
SELECT * EXCLUDE (raw, extract_date, card_number, sold_at, received_at) FROM current_headers
