-- The monthly use and cost of each staff card.
WITH uses AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month
    FROM valid_staff_discounts
    WHERE flag_void = 0 AND card_no <> '' AND transaction_number <> '' AND plu <> ''
), activity AS (
    SELECT card_no, month, count(DISTINCT transaction_number) AS receipts,
        count(DISTINCT nullif(branch_id, '')) AS branches, count(DISTINCT transaction_date) AS days
    FROM uses
    GROUP BY ALL
), costs AS (
    SELECT card_no, month, count(stdetail_seq) AS matched_lines,
        coalesce(sum(stdetail_discount_amount), 0) AS discount_amount
    FROM (SELECT DISTINCT card_no, month, transaction_number, plu FROM uses)
    LEFT JOIN sold_lines USING (transaction_number, plu)
    GROUP BY ALL
)
SELECT * FROM activity JOIN costs USING (card_no, month)
