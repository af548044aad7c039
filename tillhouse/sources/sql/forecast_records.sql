-- The accepted lines of the forecast files, with their origin.
SELECT file_id, landed_at, line_no, f[1] AS site, f[2] AS store, f[3] AS city, f[4] AS type_of_store,
    f[5] AS om, f[6] AS dm, f[7]::BIGINT AS total_days, apply([nullif(f[8], '')::$exact], $whole)[1] AS sales,
    apply([f[9]::$exact], $whole)[1] AS trx, apply([f[10]::$exact], $whole)[1] AS adt,
    apply([f[11]::$exact], $whole)[1] AS "at", f[12] AS month, f[13]::BIGINT AS year
FROM report_fields
WHERE starts_with(path, 'forecast/') AND regexp_full_match(f[7], $int) AND regexp_full_match(f[13], $int)
    AND (f[8] = '' OR regexp_full_match(f[8], $num))
    AND list_bool_and(apply(f[9:11], lambda field: regexp_full_match(field, $num)))
