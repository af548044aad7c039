-- The store list table.
SELECT * EXCLUDE (file_id, landed_at, line_no) FROM store_records
