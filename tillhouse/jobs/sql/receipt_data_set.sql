-- Headers, lines and payments stacked under one schema.
SELECT * FROM (
    SELECT 'sales_transactions' AS feed, transaction_number, st_cashier_id, st_customer_id, st_transaction_date,
        if(regexp_full_match(branch, $int), branch, NULL)::BIGINT AS st_branch_id,
        st_total_discount, st_total_paid, st_net_price, st_tax
    FROM (SELECT *, regexp_replace(st_branch_id, $padding) AS branch FROM valid_headers)
    UNION ALL BY NAME
    SELECT 'paid' AS feed, transaction_number, payment_types AS paid_payment_type, paid_paid_amount
    FROM valid_payments
    UNION ALL BY NAME
    SELECT 'sales_transaction_details' AS feed, transaction_number, stdetail_seq, plu AS stdetail_plu,
        stdetail_price, stdetail_qty, trunc(stdetail_discount_percentage)::BIGINT AS stdetail_discount_percentage,
        trunc(stdetail_extradisc_pct)::BIGINT AS stdetail_extradisc_pct, stdetail_net_price
    FROM valid_lines
)
