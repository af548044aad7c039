-- Sets of products in at least three baskets and a thousandth of all, grown one product at a time.
WITH RECURSIVE total AS (
    SELECT count(DISTINCT transaction_number) AS n FROM basket_items
), held(transaction_number, items) AS (
    SELECT DISTINCT transaction_number, []::VARCHAR[] FROM basket_items
    UNION ALL
    SELECT transaction_number, list_append(items, plu)
    FROM held JOIN basket_items USING (transaction_number)
    WHERE plu > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY items, plu) >= greatest(3, (SELECT n / 1000 FROM total))
)
SELECT array_to_string(items, '|') AS plu_set, len(items) AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM held
WHERE len(items) > 0
GROUP BY items
