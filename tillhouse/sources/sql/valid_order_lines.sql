-- The valid order lines, typed, and whether each counts as a sale.
WITH trimmed AS (
    SELECT extract_date, cash_register_id, branch_id, dorder_ordertxt,
        regexp_replace(COLUMNS(* EXCLUDE (extract_date, cash_register_id, branch_id, dorder_ordertxt)), $padding)
    FROM daily_order
), typed AS (
    SELECT extract_date, cash_register_id, branch_id, dorder_ordertxt, plu, dorder_upref,
        COLUMNS(['order_id', 'order_idx', 'pdisc'])::BIGINT,
        COLUMNS(['qty', 'price'])::$exact,
        COLUMNS(['sales_date', 'dorder_receiveon'])::DATE
    FROM trimmed
    WHERE regexp_full_match(COLUMNS(['order_id', 'order_idx', 'pdisc']), $int)
        AND regexp_full_match(COLUMNS(['qty', 'price']), $num)
        AND regexp_full_match(COLUMNS(['sales_date', 'dorder_receiveon']), $stamp)
        AND try_cast(COLUMNS(['sales_date', 'dorder_receiveon']) AS DATE) >= $first_day
)
SELECT *, pdisc = 1 OR (pdisc = 0 AND (price <> 0 OR coalesce(dorder_upref, '') <> '')) AS chargeable
FROM typed
