-- The valid receipt lines, typed. "raw" ranks the fields as delivered.
WITH trimmed AS (
    SELECT raw, extract_date, transaction_number, stdetail_item_description, stdetail_upsizeto,
        micros_transaction_number,
        regexp_replace(COLUMNS('^plu|_seq|_price|_qty|_amount|_percentage|_extradisc|_point|_flag'), $padding)
    FROM ranked_lines
)
SELECT raw, extract_date, transaction_number, stdetail_seq::BIGINT AS stdetail_seq, plu, stdetail_item_description,
    COLUMNS('_price|_qty|_amount|_percentage|_extradisc')::$exact,
    COLUMNS('_point|_flag')::BIGINT,
    stdetail_upsizeto, micros_transaction_number
FROM trimmed
WHERE regexp_full_match(COLUMNS('_seq|_point|_flag'), $int)
    AND regexp_full_match(COLUMNS('_price|_qty|_amount|_percentage|_extradisc'), $num)
