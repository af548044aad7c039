-- The files of the extract of 1 December 2019 under their delivery names.
WITH named AS (
    SELECT file_id, path, octet_length(content) AS size_bytes, string_split(path, '/')[-1][22:] AS target_name,
        regexp_extract(target_name, '(?s)^(.+)_(\d{8}_\d{6})\.txt\z', ['feed', 'moment']) AS parts,
        if(parts['moment'] LIKE '0000%', NULL, try_strptime(parts['moment'], '%Y%m%d_%H%M%S')) AS exported_at
    FROM landing_files
    WHERE contains(path, 'data_source_20191201/')
)
SELECT file_id, path, target_name, if(exported_at IS NULL, NULL, parts.feed) AS feed, exported_at, size_bytes
FROM named
