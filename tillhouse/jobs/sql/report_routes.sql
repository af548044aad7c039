-- Where each inbox report goes.
WITH titled AS (
    SELECT file_id, path, landed_at,
        CASE title
            WHEN 'Daily Discounts' THEN 'DiscDailyDetails'
            WHEN 'OTComparisonV1' THEN 'IQRYOTComparison'
            WHEN 'Sales Take Away Fee' THEN 'IQRYSalesTakeAwayFee'
            WHEN 'Tender Media' THEN 'TendersDailyDetails'
            WHEN 'Store and Date Comparison Report' THEN 'CompareKPIsByDate'
            WHEN 'Sales Mix Items Summary' THEN 'SalesMixItemsSummary' END AS data_set,
        if(data_set = 'CompareKPIsByDate', regexp_replace(string_split(date_text, '-')[2], $padding), date_text)
            AS cell,
        string_split(cell, '/') AS parts
    FROM landing_files
    WHERE starts_with(path, 'inbox/')
), named AS (
    SELECT *,
        CASE WHEN data_set IS NULL THEN 'unknown_title'
            WHEN regexp_full_match(cell, '[0-9]+/[0-9]+/[0-9]+') THEN 'routed' ELSE 'bad_date' END AS status,
        if(status = 'routed', concat_ws('_', data_set, parts[3], parts[1], parts[2]) || '.csv', NULL)
            AS target_name
    FROM titled
)
SELECT file_id, path, data_set, target_name, status,
    status = 'routed'
        AND row_number() OVER (PARTITION BY target_name ORDER BY landed_at DESC, file_id DESC) = 1 AS published
FROM named
