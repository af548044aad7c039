-- The size of the join of headers and order lines by branch.
WITH headers AS (
    SELECT branch_id, count(*) AS header_rows FROM branch_headers WHERE branch_id IS NOT NULL GROUP BY ALL
), sizes AS (
    SELECT branch_id, header_rows, count(order_id) AS order_rows,
        header_rows * greatest(order_rows, 1) AS joined_rows
    FROM headers LEFT JOIN ticketed_order_lines USING (branch_id)
    GROUP BY branch_id, header_rows
)
SELECT *, joined_rows / sum(joined_rows) OVER () AS share, joined_rows > 100000 AS over_limit FROM sizes
