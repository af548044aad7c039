-- The item feed with every field typed.
WITH trimmed AS (
    SELECT branch_id, item_class, item_burui, dp2, supplier_code, splu, unit_of_measure, item_long_description,
        brand, regexp_replace(COLUMNS(* EXCLUDE (branch_id, item_class, item_burui, dp2, supplier_code, splu,
            unit_of_measure, item_long_description, brand)), $padding)
    FROM item_master
)
SELECT branch_id, plu, item_class, item_burui, dp2, supplier_code, splu, item_description, current_price,
    unit_of_measure, item_article_code, item_long_description, brand, last_update::TIMESTAMP AS last_update,
    COLUMNS('normal_price|disc|point|constraint|get_class_flag|margin|package')::$exact,
    COLUMNS(['flag', 'perishable', 'store_type'])::BIGINT
FROM trimmed
WHERE regexp_full_match(COLUMNS('price|disc|point|constraint|get_class_flag|margin|package'), $num)
    AND regexp_full_match(COLUMNS(['flag', 'perishable', 'store_type']), $int)
    AND regexp_full_match(last_update, $stamp) AND try_cast(last_update AS DATE) >= $first_day
