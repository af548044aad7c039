-- Customers grouped by everyone whom they can reach through shared cards.
WITH RECURSIVE visits AS (
    SELECT st_customer_id, nullif(card_number, '') AS card, st_net_price
    FROM current_headers
    WHERE st_customer_id <> ''
), sharing AS (
    SELECT DISTINCT a.st_customer_id AS one, b.st_customer_id AS other FROM visits a JOIN visits b USING (card)
), reach(st_customer_id, reached) AS (
    SELECT st_customer_id, st_customer_id FROM visits
    UNION
    SELECT st_customer_id, other FROM reach JOIN sharing ON one = reached
), members AS (
    SELECT st_customer_id, min(reached) AS group_id FROM reach GROUP BY ALL
), totals AS (
    SELECT group_id, count(DISTINCT st_customer_id) AS group_customers, count(DISTINCT card) AS group_cards,
        sum(st_net_price) AS group_net_sales
    FROM members JOIN visits USING (st_customer_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (group_id)
