-- Pairs of products that at least three baskets share.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY plu) AS held FROM basket_items)
SELECT a.plu AS plu_a, b.plu AS plu_b, count(*) AS baskets, a.held AS baskets_a, b.held AS baskets_b,
    baskets / a.held AS confidence_ab, baskets / b.held AS confidence_ba,
    baskets * (SELECT count(DISTINCT transaction_number) FROM items) / (a.held * b.held) AS lift
FROM items a JOIN items b ON a.transaction_number = b.transaction_number AND a.plu < b.plu
GROUP BY a.plu, b.plu, a.held, b.held
HAVING count(*) >= 3
