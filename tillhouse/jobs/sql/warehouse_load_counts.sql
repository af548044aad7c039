-- What each table of a warehouse refresh holds, and how many rows of its feeds are invalid.
WITH stored(load_name, record, receipt) AS (
    SELECT 'item_master_load', to_json(t), NULL FROM valid_items t
    UNION ALL SELECT 'payment_master_load', to_json(t), NULL FROM valid_payment_types t
    UNION ALL SELECT 'branch_master_load', to_json(t), NULL FROM valid_branches t
    UNION ALL SELECT 'transaction_fact', to_json(t), transaction_number FROM transaction_fact t
    UNION ALL SELECT 'order_ticket_fact', to_json(t), transaction_number FROM order_ticket_fact t
    UNION ALL SELECT 'service_type_fact', to_json(t), transaction_number FROM service_type_fact t
    UNION ALL SELECT 'paid_fact', to_json(t), transaction_number FROM paid_fact t
    UNION ALL SELECT 'paid_item_fact', to_json(t), transaction_number FROM paid_item_fact t
    UNION ALL SELECT 'sales_detail_fact', to_json(t), transaction_number FROM sales_detail_fact t
), loads(load_name, feeds) AS (
    VALUES ('item_master_load', ['item_master']), ('payment_master_load', ['payment_type_master']),
        ('branch_master_load', ['branches']), ('transaction_fact', ['sales_transactions']),
        ('order_ticket_fact', ['daily_table', 'daily_order']),
        ('service_type_fact', ['transaction_types', 'transaction_times', 'sales_transactions', 'branches']),
        ('paid_fact', ['paid', 'payment_type_master', 'daily_table', 'daily_order', 'transaction_types',
            'transaction_times']),
        ('paid_item_fact', ['paid', 'payment_type_master', 'daily_table', 'daily_order', 'transaction_types',
            'transaction_times', 'sales_transaction_details', 'sales_transactions']),
        ('sales_detail_fact', ['sales_transaction_details', 'sales_transactions', 'branches', 'daily_table',
            'daily_order', 'transaction_types', 'transaction_times', 'staff_discounts'])
), counted AS (
    SELECT load_name, feeds, count(record) AS loaded_rows, count(DISTINCT record) AS distinct_rows,
        if(ends_with(load_name, '_fact'), count(DISTINCT nullif(receipt, '')), NULL) AS receipts
    FROM loads LEFT JOIN stored USING (load_name)
    GROUP BY load_name, feeds
)
SELECT * EXCLUDE (feeds), (SELECT count(*) FROM invalid_feed_rows WHERE list_contains(feeds, feed)) AS rejected_rows
FROM counted
