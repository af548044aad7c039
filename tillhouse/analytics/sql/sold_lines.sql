-- Current receipt lines that name a product and are not voided.
SELECT * FROM current_lines WHERE stdetail_flag_void = 0 AND plu <> ''
