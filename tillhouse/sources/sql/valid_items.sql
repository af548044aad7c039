-- The item master as a product dimension.
SELECT regexp_replace(plu, $padding) AS plu, item_burui,
    regexp_replace(item_article_code, $padding) AS item_article_code, item_long_description
FROM item_master
