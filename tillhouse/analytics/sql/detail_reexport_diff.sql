-- Lines of re-exported receipts that files and feed hold a different number of times.
WITH both_sides AS (
    SELECT * FROM (
        SELECT * EXCLUDE (file_id, path, line_no), true AS in_file FROM reexported_lines
        UNION ALL BY NAME
        SELECT * EXCLUDE (raw, extract_date) REPLACE (
                coalesce(plu, '') AS plu,
                coalesce(stdetail_item_description, '') AS stdetail_item_description,
                coalesce(stdetail_upsizeto, '') AS stdetail_upsizeto,
                coalesce(micros_transaction_number, '') AS micros_transaction_number),
            false AS in_file
        FROM valid_lines SEMI JOIN reexported_lines USING (transaction_number)
    )
)
SELECT * EXCLUDE (in_file), count(*) FILTER (in_file) AS file_copies, count(*) FILTER (NOT in_file) AS feed_copies
FROM both_sides
GROUP BY ALL
HAVING file_copies <> feed_copies
