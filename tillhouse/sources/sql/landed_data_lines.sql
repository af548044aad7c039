-- The non-empty lines after each file's header, decoded, with the number of bytes that decoding dropped.
WITH files AS (
    SELECT file_id, path, landed_at, string_split(content::VARCHAR, '\x0A') AS pieces FROM landing_files
), pieces AS (
    SELECT file_id, path, landed_at, len(pieces) AS last_line_no, generate_subscripts(pieces, 1) AS line_no,
        unnest(pieces)::BLOB AS bytes
    FROM files
), texts AS (
    SELECT *, replace(decode(bytes, 'ignore'), chr(65533), '') AS text FROM pieces
)
SELECT file_id, path, landed_at, string_split(path, '/')[-1] AS file_name, line_no,
    octet_length(bytes) - strlen(text) AS dropped_bytes,
    if(line_no < last_line_no, regexp_replace(text, '\r\z', ''), text) AS line
FROM texts
WHERE line_no > 1 AND line <> ''
