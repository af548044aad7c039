-- The distinct products that each receipt sold.
SELECT DISTINCT transaction_number, plu FROM sold_lines WHERE stdetail_qty > 0
