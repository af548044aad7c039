-- The budget table.
SELECT * EXCLUDE (file_id, landed_at, line_no) FROM budget_records
