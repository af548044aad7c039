"""Test audits, reconciliations and store tables on handwritten rows."""

from datetime import date, datetime

from tests.support.frames import row_counts
from tests.support.source import FIRST, SECOND, raw_line, format_timestamp
from tillhouse.analytics import audits, reconciliation
from tillhouse.jobs import stores, ticket_files
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    GROWING_FEEDS,
    HEADERS,
    LINES,
    ORDER_LINES,
    PAYMENT_TYPES,
    PAYMENTS,
    PRICE_LIST,
    TICKETS,
)
from tillhouse.sources.reports import STORES

DAY = date(2020, 1, 5)


def receipt(number, **values):
    return {"transaction_number": f"R{number}", **values}


def report_file(folder, *lines, day=6):
    content = "\n".join(["header", *lines]).encode()
    return {
        "path": f"{folder}/report.csv",
        "content": content,
        "landed_at": datetime(2020, 1, day),
    }


def store_list_file(day, *entries):
    records = [
        f",{site},{name}" + "," * (len(STORES.headers) - 3) for site, name in entries
    ]
    return report_file("stores", day=day) | {
        "content": "\n".join([",".join(STORES.headers), *records]).encode()
    }


def extract_file(feed, *lines):
    return {
        "path": f"pos/x_{feed.name}_1.txt",
        "content": b"\n".join([b"header", *lines]),
    }


def test_kpi_reconciliation_has_inclusive_one_percent_tolerance(spark, source):
    source.add(BRANCHES, {"branch_sap": "S1"})
    sales_by_day = {1: "100", 2: "99.9999999999", 3: "100", 4: "5"}
    source.add(
        HEADERS,
        *[
            receipt(day, st_transaction_date=format_timestamp(day), st_net_price=net)
            for day, net in sales_by_day.items()
        ],
    )
    report_lines = [
        f"S1,here,1-{day}-2020,{net},0,0,0,0,0,1,0,0"
        for day, net in ((1, 101), (2, 101), (3, 99), (5, 7))
    ]
    source.land(report_file("kpi", *report_lines), report_file("kpi", report_lines[0]))
    actual = {
        row.date.day: row.status
        for row in reconciliation.kpi_reconciliation(spark, source.path).collect()
    }
    assert actual == {
        1: "match",
        2: "mismatch",
        3: "match",
        4: "till_only",
        5: "report_only",
    }


def test_tender_reconciliation_has_inclusive_one_percent_tolerance(spark, source):
    source.add(HEADERS, {})
    source.add(
        PAYMENT_TYPES,
        *[
            {"payment_types": str(n), "paid_payment_description": f"T{n}"}
            for n in range(2)
        ],
    )
    source.add(
        PAYMENTS,
        *[
            {"payment_types": str(n), "seq": str(n), "paid_paid_amount": "-0.3"}
            for n in range(3)
        ],
    )
    source.land(
        report_file(
            "tenders", "T0,-0.303,0,1,0,1/5/2020", "T1,-0.3030000001,0,1,0,1/5/2020"
        )
    )
    actual = row_counts(
        reconciliation.tender_reconciliation(spark, source.path),
        "tender_type",
        "status",
    )
    assert actual == {
        ("T0", "match"): 1,
        ("T1", "mismatch"): 1,
        ("UNKNOWN", "till_only"): 1,
    }


def test_sales_are_compared_with_latest_budget_and_forecast(spark, source):
    def make_budget_line(month, sales):
        return f"S1,store,1/1/2010,,,,,2020,{month},{sales},,,0,0"

    source.add(BRANCHES, {"branch_sap": "S1"})
    source.add(HEADERS, {"st_net_price": "30"})
    source.land(
        report_file("budget", make_budget_line(1, 40), make_budget_line(2, 0), day=9),
        report_file("budget", make_budget_line(1, 10)),
    )
    source.land(report_file("forecast", "S1,,,,,,31,35,0,0,0,JANUARY,2020"))
    actual = row_counts(reconciliation.budget_vs_actual(spark, source.path))
    assert actual == {
        ("S1", 2020, 1, 40.0, 35, 30.0, -10.0, 0.75): 1,
        ("S1", 2020, 2, 0.0, None, 0.0, 0.0, None): 1,
    }


def test_duplicate_line_audit_ignores_extract_date_but_not_padding(spark, source):
    source.add(PAYMENTS, {}, {}, {"extract_date": SECOND}, {"seq": " 0"})
    actual = {
        row.feed: row[1:]
        for row in audits.duplicate_line_audit(spark, source.path).collect()
    }
    assert actual == {feed.name: (0, 0, 0, 0) for feed in GROWING_FEEDS} | {
        PAYMENTS.name: (4, 2, 1, 3)
    }


def test_order_line_fan_out_is_reported_as_duplicate_keys_and_inflated_sales(
    spark, source
):
    source.add(LINES, {"stdetail_net_price": "0.1"}, {"stdetail_seq": "1", "plu": "P2"})
    source.add(TICKETS, {})
    source.add(
        ORDER_LINES,
        {},
        {"dorder_receiveon": format_timestamp(6)},
        {"dorder_upref": "SOY"},
    )
    assert row_counts(audits.duplicate_fact_keys(spark, source.path)) == {
        ("R1", 0, 3, 2): 1
    }
    inflation = row_counts(audits.fact_inflation_audit(spark, source.path))
    assert inflation == {
        ("001", 3, 1, 0.3, 0.1, 0.2, 3.0): 1,
        (None, 1, 1, 1.0, 1.0, 0.0, 1.0): 1,
    }


def test_balance_audit_reports_first_issue_per_receipt(spark, source):
    source.add(HEADERS, receipt(1, st_net_price="0.3"), *map(receipt, range(3, 7)))
    source.add(
        LINES,
        {"stdetail_net_price": "0.1"},
        {"stdetail_seq": "1", "stdetail_net_price": "0.2"},
    )
    source.add(
        LINES, receipt(2), receipt(4), receipt(5, stdetail_flag_void="1"), receipt(6)
    )
    source.add(
        PAYMENTS,
        receipt(1),
        receipt(5, paid_paid_amount="2"),
        receipt(6, paid_paid_amount="2"),
    )
    issues = ["no_header", "no_lines", "no_payment", "lines_differ", "payments_differ"]
    actual = row_counts(
        audits.receipt_balance_audit(spark, source.path), "transaction_number", "issue"
    )
    assert actual == {
        (f"R{number}", issue): 1 for number, issue in enumerate(issues, start=2)
    }


def test_coverage_counts_each_receipt_once(spark, source):
    for feed in GROWING_FEEDS:
        source.add(feed, {}, {})
    source.add(BRANCHES, {})
    source.add(HEADERS, receipt(2, st_branch_id="unlisted"))
    source.add(TICKETS, receipt(2, order_id="9"))
    columns = (
        "st_transaction_date",
        "receipts",
        "with_branch",
        "with_lines",
        "with_ticket",
        "with_order",
        "complete",
    )
    assert row_counts(audits.feed_coverage_audit(spark, source.path), *columns) == {
        (DAY, 2, 1, 1, 2, 1, 1): 1
    }


def test_late_arrival_profile_reports_lag_days_and_cumulative_share(spark, source):
    source.add(
        HEADERS,
        {},
        {"st_receiveon": format_timestamp(5, hour=23)},
        {"st_receiveon": format_timestamp(4)},
        {"st_receiveon": format_timestamp(8)},
    )
    actual = row_counts(
        audits.late_arrival_profile(spark, source.path),
        "lag_days",
        "row_count",
        "cumulative_share",
    )
    assert actual == {(-1, 1, 0.25): 1, (0, 2, 0.75): 1, (3, 1, 1.0): 1}


def test_non_blank_codes_missing_from_master_data_are_reported(spark, source):
    source.add(PRICE_LIST, {})
    source.add(
        LINES, {}, {"plu": " "}, {"plu": "P9"}, {"plu": " P9", "extract_date": SECOND}
    )
    assert row_counts(audits.unlisted_codes(spark, source.path)) == {
        (PRICE_LIST.name, LINES.name, "P9", 2, FIRST, SECOND): 1
    }


def test_receipt_is_split_when_header_is_only_in_another_extract(spark, source):
    source.add(LINES, *map(receipt, (1, 1, 2, 3)))
    source.add(
        HEADERS,
        receipt(1),
        receipt(1, extract_date=SECOND),
        receipt(2, extract_date=SECOND),
    )
    assert row_counts(audits.split_receipt_audit(spark, source.path)) == {
        (FIRST, HEADERS.name, 2, 1, 0.5): 1
    }


def test_malformed_lines_are_reported_with_most_severe_error(spark, source):
    # Synthetic lines, deliberately corrupted for the test.
    valid_line = raw_line(TICKETS)
    source.land(
        extract_file(
            TICKETS,
            valid_line,
            b"",
            b"\xffx",
            raw_line(TICKETS, order_id="x"),
            valid_line + b"\xe9",
        )
    )
    actual = row_counts(
        audits.feed_file_line_audit(spark, source.path),
        "line_no",
        "outcome",
        "bad_column",
        "dropped_bytes",
    )
    assert actual == {
        (4, "short", None, 1): 1,
        (5, "invalid", "order_id", 0): 1,
        (6, "repaired", None, 1): 1,
    }


def test_reexport_diff_compares_typed_values_and_row_counts(spark, source):
    source.add(
        LINES, {"stdetail_upsizeto": None}, {"plu": "P2"}, {"plu": "P3"}, receipt(2)
    )
    source.land(
        extract_file(
            LINES,
            raw_line(LINES, stdetail_qty="1.00"),
            *[raw_line(LINES, plu="P2")] * 2,
        )
    )
    actual = row_counts(
        audits.detail_reexport_diff(spark, source.path),
        "plu",
        "file_copies",
        "feed_copies",
    )
    assert actual == {("P2", 2, 1): 1, ("P3", 0, 1): 1}


def test_ticket_lines_are_deduplicated_on_raw_content(spark, source):
    source.land(
        extract_file(TICKETS, raw_line(TICKETS), b"short"),
        extract_file(TICKETS, raw_line(TICKETS)),
    )
    source.land(extract_file(TICKETS, raw_line(TICKETS, status="other")))
    assert row_counts(
        ticket_files.load_distinct_ticket_lines(spark, source.path),
        "transaction_number",
    ) == {("R1",): 2}


def test_store_history_adds_a_version_for_each_change(spark, source):
    source.land(
        store_list_file(4, ("S1", "Old")),
        store_list_file(1, ("S1", "Old"), ("S2", "Other"), ("", "None")),
    )
    source.land(
        store_list_file(2, ("S1", "Outdone")),
        store_list_file(2, ("S1", "Draft"), ("S1", "Old")),
    )
    source.land(store_list_file(3, ("S1", "old")))
    history_df = stores.load_store_history(spark, source.path)
    versions_df = history_df.selectExpr(
        "site_code",
        "version",
        "day(valid_from)",
        "day(valid_to)",
        "revisions",
        "store_name",
    )
    assert row_counts(versions_df) == {
        ("S1", 1, 1, 3, 2, "Old"): 1,
        ("S1", 2, 3, 4, 1, "old"): 1,
        ("S1", 3, 4, None, 1, "Old"): 1,
        ("S2", 1, 1, None, 1, "Other"): 1,
    }


def test_scorecard_deduplicates_records_and_leaves_missing_reports_null(spark, source):
    kpi_file = report_file(
        "kpi",
        "S1,here,1-5-2020,30,1,2,6,0,0,4,0,0",
        "S1,here,1-31-2020,10,1,2,4,0,0,4,0,0",
    )
    order_types_file = report_file(
        "order_types",
        "2020-1-5,,,Take,5,S1",
        "2020-1-5,,,Eat,2,S1",
        "2020-1-6,,,Eat,3,S1",
    )
    source.land(
        kpi_file,
        kpi_file,
        order_types_file,
        report_file("takeaway", "2020-2-1,0,,0,,0,,,1,7,"),
    )
    source.land(store_list_file(2, ("S1", "New")), store_list_file(1, ("S1", "Old")))
    assert row_counts(stores.load_store_scorecard(spark, source.path)) == {
        ("S1", FIRST, "New", "", "", 40, 2, 4.0, 10, 8, 0.25, 10, "Eat", None): 1,
        ("", date(2020, 2, 1), *[None] * 11, 7): 1,
    }
