-- The trimmed, comma-separated fields of every data line, as "f".
SELECT file_id, path, landed_at, line_no,
    apply(string_split(line, ','), lambda field: regexp_replace(field, $padding)) AS f
FROM landed_data_lines
