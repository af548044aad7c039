"""Test finance loads and the delivery of landed files."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.frames import row_counts, create_df
from tests.support.stops import stop_at
from tillhouse import tables
from tillhouse.jobs.finance import refresh_finance_reports
from tillhouse.jobs.routing import deliver_files_of_day, route_reports
from tillhouse.sinks.files import write_files
from tillhouse.sinks.warehouse import Warehouse


def read_files(*path_parts):
    root_dir = Path(*path_parts)
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def test_refresh_retry_completes_all_tables_after_interruption(spark, source, output):
    source.land(
        {"path": "tenders/a.csv", "content": b"h\nCash,1,1,1,1,1/5/2020\nCash,1"},
        {"path": "tenders/empty.csv"},
        {"path": "order_types/a.csv", "content": b"h\n2020-1-5,a,007,b,-5,S1"},
    )
    report_names = ["tenders", "order_types"]
    with stop_at(Warehouse, "replace", call=3):
        refresh_finance_reports(spark, source.path, output, only=report_names)
    counts_df = refresh_finance_reports(spark, source.path, output, only=report_names)
    assert set(row_counts(counts_df)) == {
        ("tenders", 2, 1, 1),
        ("order_types", 1, 1, 0),
    }
    quarantine_df = Warehouse(spark, output).read(
        tables.get_rejected_lines_table(tables.DAILY_TENDERS)
    )
    assert row_counts(quarantine_df) == {
        (1, "tenders/a.csv", 3, "short", None, "Cash,1"): 1
    }
    assert not Path(output, tables.BUDGET.name).exists()


def test_refresh_rejects_unknown_report(spark, source):
    with pytest.raises(ValueError, match="wages"):
        refresh_finance_reports(spark, source.path, only=["wages"])


def test_delivers_files_for_run_date_unchanged(spark, source, output):
    # Synthetic binary content that is not valid text.
    source.land(
        {"path": "a/Report_2020_1_5.csv", "content": b"\xff\x00\r\n"},
        {"path": "b/Report_2020_1_5.csv", "content": b""},
        {"path": "v1.0/Other_2020_01_05", "content": b"3"},
        {"path": "a/Report_2020_1_15.csv"},
        {"path": "a/Report_2020_1_5.csv.gz"},
        {"path": "a/notes.txt"},
    )
    for _ in range(2):
        manifest_df = deliver_files_of_day(
            spark, source.path, output, run_date=date(2020, 1, 5)
        )
    assert set(row_counts(manifest_df, "data_set", "size_bytes")) == {
        ("Report", 4),
        ("Report", 0),
        ("Other", 1),
    }
    assert read_files(output, "delivered", "2020-01-05") == {
        "1/Report_2020_1_5": b"\xff\x00\r\n",
        "2/Report_2020_1_5": b"",
        "3/Other_2020_01_05": b"3",
    }


def test_publishes_latest_upload_and_quarantines_unroutable_files(
    spark, source, output
):
    report = {
        "path": "inbox/x",
        "title": "Store and Date Comparison Report",
        "date_text": "1/1/2020 - 1/05/2020",
    }
    source.land(
        report | {"content": b"tied", "landed_at": datetime(2020, 1, 9)},
        report | {"content": b"latest", "landed_at": datetime(2020, 1, 9)},
        report | {"content": b"early"},
        report | {"content": b"untitled", "title": None},
        report | {"content": b"undated", "date_text": "1/5/2020"},
    )
    assert row_counts(
        route_reports(spark, source.path, output).filter("published"), "file_id"
    ) == {(2,): 1}
    assert read_files(output, "published") == {
        "CompareKPIsByDate_2020_1_05.csv": b"latest"
    }
    assert read_files(output, "set_aside") == {
        "unknown_title/4": b"untitled",
        "bad_date/5": b"undated",
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="does not name a file below"):
        write_files(
            create_df(spark, "name string, content binary", [("../escaped", b"x")]),
            str(tmp_path / "out"),
        )
    assert not read_files(tmp_path)
