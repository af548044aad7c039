-- The latest valid header of each receipt.
SELECT * FROM valid_headers
WHERE transaction_number <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_number ORDER BY received_at DESC, raw DESC) = 1
