-- What each finance load takes and rejects.
WITH loaded(report, loaded_rows) AS (
    SELECT 'discounts', count(*) FROM discount_records
    UNION ALL SELECT 'tenders', count(*) FROM tender_records
    UNION ALL SELECT 'kpi', count(*) FROM kpi_records
    UNION ALL SELECT 'order_types', count(*) FROM order_type_records
    UNION ALL SELECT 'takeaway', count(*) FROM takeaway_records
    UNION ALL SELECT 'sales_mix', count(*) FROM sales_mix_records
    UNION ALL SELECT 'budget', count(*) FROM budget_records
    UNION ALL SELECT 'forecast', count(*) FROM forecast_records
    UNION ALL SELECT 'stores', count(*) FROM store_records
), offered AS (
    SELECT path, line FROM landed_data_lines WHERE NOT starts_with(path, 'stores/')
    UNION ALL
    SELECT path, unnest(regexp_extract_all(decode(content, 'ignore'), '("[^"]*"|[^"\r\n])+')[2:])
    FROM landing_files
    WHERE starts_with(path, 'stores/')
)
SELECT report, (SELECT count(*) FROM landing_files WHERE starts_with(path, report || '/')) AS files,
    loaded_rows,
    (SELECT count(*) FROM offered WHERE starts_with(path, report || '/')) - loaded_rows AS rejected_rows
FROM loaded
