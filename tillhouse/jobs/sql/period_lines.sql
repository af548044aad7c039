-- The valid lines of the receipt line files of January 2020.
SELECT * EXCLUDE (file_id, path, line_no), path AS source_path,
    strptime(path[17:24], '%Y%m%d')::DATE AS period_start
FROM reexported_lines
WHERE path[:25] IN ('pos/data_source_20200101/', 'pos/data_source_20200111/', 'pos/data_source_20200121/')
