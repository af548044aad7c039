-- The forecast table.
SELECT * EXCLUDE (file_id, landed_at, line_no) FROM forecast_records
