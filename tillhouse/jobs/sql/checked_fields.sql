-- The fields that can make a row invalid, with their position and the pattern of their type.
SELECT *, pattern IN ($day, $stamp) AS is_date
FROM (VALUES
    ('sales_transactions', 2, 'st_cashier_id', $int),
    ('sales_transactions', 6, 'st_transaction_date', $stamp),
    ('sales_transactions', 7, 'st_total_discount', $num),
    ('sales_transactions', 13, 'st_cash_register_id', $int),
    ('sales_transactions', 14, 'st_total_paid', $num),
    ('sales_transactions', 15, 'st_net_price', $num),
    ('sales_transactions', 16, 'st_tax', $num),
    ('sales_transactions', 21, 'st_flag_return', $int),
    ('sales_transactions', 22, 'st_register_return', $int),
    ('sales_transactions', 23, 'st_trans_date_return', $stamp),
    ('sales_transactions', 31, 'st_receiveon', $stamp),
    ('sales_transaction_details', 2, 'stdetail_seq', $int),
    ('sales_transaction_details', 5, 'stdetail_price', $num),
    ('sales_transaction_details', 6, 'stdetail_qty', $num),
    ('sales_transaction_details', 7, 'stdetail_amount', $num),
    ('sales_transaction_details', 8, 'stdetail_discount_percentage', $num),
    ('sales_transaction_details', 9, 'stdetail_discount_amount', $num),
    ('sales_transaction_details', 10, 'stdetail_extradisc_pct', $num),
    ('sales_transaction_details', 11, 'stdetail_extradisc_amt', $num),
    ('sales_transaction_details', 12, 'stdetail_net_price', $num),
    ('sales_transaction_details', 13, 'stdetail_point_received', $int),
    ('sales_transaction_details', 14, 'stdetail_flag_void', $int),
    ('sales_transaction_details', 15, 'stdetail_flag_status', $int),
    ('sales_transaction_details', 16, 'stdetail_flag_paket_discount', $int),
    ('paid', 2, 'payment_types', $int),
    ('paid', 3, 'seq', $int),
    ('paid', 8, 'paid_paid_amount', $num),
    ('daily_table', 1, 'sales_date', $stamp),
    ('daily_table', 3, 'order_id', $int),
    ('daily_table', 11, 'receiveon', $stamp),
    ('daily_order', 1, 'sales_date', $stamp),
    ('daily_order', 3, 'order_id', $int),
    ('daily_order', 4, 'order_idx', $int),
    ('daily_order', 10, 'qty', $num),
    ('daily_order', 16, 'pdisc', $int),
    ('daily_order', 20, 'price', $num),
    ('daily_order', 24, 'dorder_receiveon', $stamp),
    ('transaction_types', 4, 'sales_date', $day),
    ('transaction_times', 1, 'trans_date', $day),
    ('transaction_times', 2, 'timetrans', $clock),
    ('staff_discounts', 3, 'disc_time', $stamp),
    ('staff_discounts', 5, 'flag_void', $int),
    ('staff_discounts', 6, 'copy_date', $stamp),
    ('staff_discounts', 8, 'transaction_date', $stamp),
    ('branches', 4, 'branch_profile', $int),
    ('payment_type_master', 1, 'payment_types', $int),
    ('payment_type_master', 4, 'seq', $int)
) AS fields(feed, place, name, pattern)
