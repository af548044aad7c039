-- Receipt lines that the sales fact holds more than once.
SELECT transaction_number, stdetail_seq, count(*) AS fact_rows, count(DISTINCT fact) AS distinct_rows
FROM sales_detail_fact fact
GROUP BY ALL
HAVING count(*) > 1
