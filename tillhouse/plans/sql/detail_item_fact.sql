-- Receipt lines with their header's calendar and branch, and their product's master rows.
SELECT l.* EXCLUDE (raw, extract_date),
    h.st_transaction_date, h.st_year, h.st_month, h.st_day, h.st_dayname, h.st_week, h.branch_id,
    i.item_burui, i.item_article_code, i.item_long_description
FROM valid_lines l
LEFT JOIN branch_headers h ON h.transaction_number = l.transaction_number
LEFT JOIN valid_items i ON i.plu = l.plu
