-- The files whose name ends in 29 February 2020.
WITH named AS (
    SELECT file_id, path, octet_length(content) AS size_bytes,
        regexp_replace(string_split(path, '/')[-1], '\.[^.]*\z', '') AS target_name,
        regexp_extract(target_name, '(?s)^(.*)_([0-9]+)_([0-9]+)_([0-9]+)\z', ['stem', 'y', 'm', 'd']) AS parts
    FROM landing_files
)
SELECT file_id, path, target_name, parts.stem AS data_set, size_bytes
FROM named
WHERE ltrim(parts.y, '0') = '2020' AND ltrim(parts.m, '0') = '2' AND ltrim(parts.d, '0') = '29'
