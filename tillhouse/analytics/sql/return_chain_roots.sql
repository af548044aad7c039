-- Each return's chain, followed link by link until it ends or repeats.
WITH RECURSIVE links AS (
    SELECT transaction_number, st_transaction_date AS returned_on, st_trans_num_return AS parent
    FROM current_headers
    WHERE st_flag_return = 1 AND st_trans_num_return <> ''
), walk(origin, ancestor, visited) AS (
    SELECT transaction_number, parent, [transaction_number] FROM links
    UNION ALL
    SELECT origin, parent, list_append(visited, ancestor)
    FROM walk JOIN links ON transaction_number = ancestor
    WHERE NOT list_contains(visited, ancestor)
), ends AS (
    SELECT * FROM walk ANTI JOIN links ON transaction_number = ancestor
)
SELECT r.transaction_number,
    CASE WHEN ancestor IS NULL THEN 'cycle' WHEN sale.transaction_number IS NULL THEN 'missing'
        ELSE 'resolved' END AS status,
    ancestor AS root_transaction_number, len(visited) AS depth,
    returned_on - sale.st_transaction_date AS days_since_sale
FROM links r
LEFT JOIN ends ON origin = r.transaction_number
LEFT JOIN current_headers sale ON sale.transaction_number = ancestor
