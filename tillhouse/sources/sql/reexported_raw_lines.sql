-- The fields of those lines of the receipt line files that are long enough.
SELECT file_id, path, line_no, f[1] AS transaction_number, f[2] AS stdetail_seq, f[3] AS plu,
    f[4] AS stdetail_item_description, f[5] AS stdetail_price, f[6] AS stdetail_qty, f[7] AS stdetail_amount,
    f[8] AS stdetail_discount_percentage, f[9] AS stdetail_discount_amount, f[10] AS stdetail_extradisc_pct,
    f[11] AS stdetail_extradisc_amt, f[12] AS stdetail_net_price, f[13] AS stdetail_point_received,
    f[14] AS stdetail_flag_void, f[15] AS stdetail_flag_status, f[16] AS stdetail_flag_paket_discount,
    f[17] AS stdetail_upsizeto, f[18] AS micros_transaction_number
FROM (SELECT *, string_split(line, '|') AS f FROM landed_data_lines)
WHERE starts_with(path, 'pos/') AND contains(file_name, '_sales_transaction_details_') AND len(f) >= 18
