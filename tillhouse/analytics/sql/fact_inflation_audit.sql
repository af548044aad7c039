-- How far the sales fact overstates each branch's net sales.
WITH marked AS (
    SELECT branch_id, stdetail_net_price AS net,
        row_number() OVER (PARTITION BY branch_id, transaction_number, stdetail_seq, stdetail_net_price) = 1
            AS is_first
    FROM sales_detail_fact
)
SELECT branch_id, count(*) AS fact_rows, count(*) FILTER (is_first) AS line_rows, sum(net) AS fact_net,
    sum(net) FILTER (is_first) AS line_net, fact_net - line_net AS overstated_net, fact_rows / line_rows AS fanout
FROM marked
GROUP BY branch_id
