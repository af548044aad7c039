"""Registry of jobs that can be run by name."""

from tillhouse.analytics import (
    allocation,
    audits,
    baskets,
    links,
    reconciliation,
    sales,
    sketches,
)
from tillhouse.jobs import (
    facts,
    feed_files,
    feeds,
    finance,
    masters,
    periods,
    refresh,
    restatement,
    routing,
    stores,
    ticket_files,
)
from tillhouse.models import forecast, segments, service_type
from tillhouse.plans import line_views, order_facts, orders, payment_facts, receipts
from tillhouse.streaming import appends, distinct, matching, totals

# Called as job(spark, source, output): they write their own tables.
LOADS = (
    facts.load_sales_detail_fact,
    facts.export_sales_detail_fact,
    facts.load_merged_sales_fact,
    facts.export_order_fact_by_line,
    facts.export_order_fact_by_branch,
    facts.load_order_ticket_fact,
    facts.load_order_detail_fact,
    facts.load_paid_fact,
    facts.load_paid_item_fact,
    facts.load_transaction_fact,
    facts.load_service_type_fact,
    facts.load_receipt_summaries,
    refresh.refresh_warehouse,
    restatement.restate_sales_fact,
    periods.load_sales_periods,
    periods.load_fact_periods,
    periods.upsert_transactions,
    periods.load_period_lines,
    ticket_files.load_distinct_ticket_lines,
    feed_files.deliver_and_load_feeds,
    feed_files.load_feed_files,
    masters.load_branch_master,
    masters.load_payment_master,
    masters.load_item_master,
    masters.load_item_price_list,
    feeds.quarantine_feeds,
    feeds.load_staff_discounts,
    feeds.export_order_records,
    feeds.import_order_dump,
    feeds.load_receipt_data_set,
    finance.refresh_finance_reports,
    finance.load_daily_discounts,
    finance.load_daily_tenders,
    finance.load_store_kpis,
    finance.load_order_type_sales,
    finance.load_takeaway_fees,
    finance.load_sales_mix,
    finance.load_budget,
    finance.load_forecast,
    finance.load_store_list,
    finance.export_distinct_discounts,
    stores.load_store_history,
    stores.load_store_scorecard,
    routing.deliver_files_of_day,
    routing.route_reports,
    appends.load_new_line_files,
    appends.label_new_payments,
    distinct.pass_on_new_tickets,
    matching.match_new_orders,
    totals.update_daily_branch_totals,
    totals.update_till_activity,
)

# Called as job(spark, source): they return a DataFrame for the caller to write.
REPORTS = (
    receipts.transaction_branch_dimension,
    receipts.received_service_types,
    orders.order_line_tickets,
    orders.ticket_order_outer_join,
    order_facts.branch_join_fanout,
    payment_facts.paid_detail_lines,
    payment_facts.paid_line_fact,
    line_views.detail_item_fact,
    line_views.detail_ticket_orders,
    line_views.ticket_detail_right_join,
    line_views.net_price_check,
    feeds.blank_fields_to_null,
    routing.feed_file_catalog,
    audits.duplicate_line_audit,
    audits.duplicate_fact_keys,
    audits.fact_inflation_audit,
    audits.receipt_balance_audit,
    audits.feed_coverage_audit,
    audits.unlisted_codes,
    audits.split_receipt_audit,
    audits.late_arrival_profile,
    audits.feed_file_line_audit,
    audits.detail_reexport_diff,
    sales.daily_branch_sales,
    sales.sales_calendar_rollup,
    sales.item_sales_mix,
    sales.top_items_per_branch,
    sales.tender_mix_daily,
    sales.service_hourly_sales,
    sales.staff_discount_usage,
    sales.district_sales_ranking,
    allocation.tender_sales_by_product_group,
    reconciliation.kpi_reconciliation,
    reconciliation.tender_reconciliation,
    reconciliation.budget_vs_actual,
    baskets.basket_item_pairs,
    baskets.frequent_item_sets,
    links.return_chain_roots,
    links.customer_card_groups,
    sketches.approx_distinct_customers,
    sketches.approx_receipt_quantiles,
    sketches.approx_frequent_order_values,
    forecast.branch_sales_forecast,
    service_type.service_type_classifier,
    segments.branch_segments,
)
