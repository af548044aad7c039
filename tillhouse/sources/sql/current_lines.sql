-- The latest valid version of each receipt line.
SELECT * FROM valid_lines
WHERE transaction_number <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_number, stdetail_seq ORDER BY extract_date DESC, raw DESC) = 1
