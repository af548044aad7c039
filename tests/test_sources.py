"""Tests for reading feeds and landed files from tables and plain folders."""

import csv
import io
import json
import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support.frames import row_counts, create_df
from tests.support.source import (
    FIRST,
    SECOND,
    THIRD,
    export,
    raw_line,
    format_timestamp,
    write,
)
from tillhouse.functions.fields import TEXT
from tillhouse.jobs.finance import refresh_finance_reports
from tillhouse.jobs.routing import deliver_files_of_day, route_reports
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    HEADERS,
    LINES,
    PAYMENT_TYPES,
    PAYMENTS,
)
from tillhouse.sources.feeds import open_feeds
from tillhouse.sources.layout import Layout
from tillhouse.sources.quoted_csv import parse_csv
from tillhouse.sources.record_dumps import parse_record_dump
from tillhouse.sources.reports import DISCOUNTS
from tillhouse.streaming.appends import label_new_payments, load_new_line_files


def test_current_header_is_latest_valid_row_with_ties_broken_by_max_values(
    spark, source
):
    source.add(
        HEADERS,
        {"st_receiveon": format_timestamp(5, hour=10), "st_net_price": "1"},
        {
            "st_receiveon": format_timestamp(5, hour=9),
            "st_net_price": "2",
            "extract_date": SECOND,
        },
        {"st_receiveon": format_timestamp(6), "st_net_price": "3", "st_tax": "bad"},
        {"transaction_number": "R2", "card_number": None, "st_net_price": "9"},
        {"transaction_number": "R2", "card_number": "", "st_net_price": "10"},
        {"transaction_number": "R2", "card_number": "", "st_net_price": "4"},
        {"transaction_number": ""},
    )
    current = open_feeds(spark, source.path).current(
        HEADERS, "transaction_number", "st_net_price"
    )
    assert row_counts(current) == {("R1", 1.0): 1, ("R2", 4.0): 1}


def test_extract_parsing_ignores_quoting_and_drops_invalid_bytes(spark, tmp_path):
    # Synthetic corrupted text.
    corrupted = raw_line(LINES, stdetail_item_description='"Café 12" X').replace(
        b"X", b"\xe9"
    )
    extra = raw_line(LINES, plu=" P2 ") + b"|extra"
    short = b"R9|1|P1"
    invalid = raw_line(LINES, stdetail_qty="1,5")
    export(tmp_path, FIRST, LINES.name, corrupted, b"", short, invalid)
    export(tmp_path, SECOND, LINES.name, extra)
    export(tmp_path, THIRD, LINES.name)

    feeds = open_feeds(spark, str(tmp_path))
    columns = (
        "plu",
        "stdetail_item_description",
        "micros_transaction_number",
        "extract_date",
    )
    assert row_counts(feeds.valid(LINES, *columns)) == {
        ("P1", '"Café 12" ', "", FIRST): 1,
        ("P2", "", "", SECOND): 1,
    }
    assert row_counts(
        feeds.rejected(LINES), "bad_column", "bad_fields", "raw_line"
    ) == {
        ("stdetail_item_description", 15, short.decode()): 1,
        ("stdetail_qty", 1, invalid.decode()): 1,
    }
    assert row_counts(
        open_feeds(spark, str(tmp_path), [SECOND, THIRD]).valid(LINES, "plu")
    ) == {("P2",): 1}
    empty_feeds = open_feeds(spark, str(tmp_path), [date(2021, 1, 1)])
    assert empty_feeds.valid(LINES).isEmpty() and not empty_feeds.skewed(LINES)


def test_multi_partition_read_skips_only_the_header(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    export(
        tmp_path,
        FIRST,
        LINES.name,
        *[raw_line(LINES, stdetail_seq=str(seq)) for seq in range(500)],
    )
    lines = open_feeds(spark, str(tmp_path)).raw(LINES)
    assert lines.rdd.getNumPartitions() > 5
    assert row_counts(lines, "stdetail_seq") == Counter(
        (str(seq),) for seq in range(500)
    )


def test_master_table_reads_latest_export_by_configured_name(spark, tmp_path, setting):
    export(tmp_path, FIRST, "Shops", b"001|S1|Old|1")
    export(tmp_path, SECOND, "Shops", b"001|S1|New|1")
    with pytest.raises(FileNotFoundError):
        open_feeds(spark, str(tmp_path)).valid(BRANCHES)
    setting("spark.tillhouse.exportName.branches", "Shops")
    assert row_counts(open_feeds(spark, str(tmp_path)).valid(BRANCHES)) == {
        ("001", "S1", "New", 1): 1
    }


def test_extract_files_can_be_streamed(spark, tmp_path, output):
    folder = tmp_path / "pos"
    export(folder, FIRST, PAYMENT_TYPES.name, raw_line(PAYMENT_TYPES))
    export(folder, FIRST, PAYMENTS.name, raw_line(PAYMENTS), b"short")
    label_new_payments(spark, str(folder), output)
    export(folder, SECOND, PAYMENTS.name, raw_line(PAYMENTS, seq="2"))
    assert row_counts(
        label_new_payments(spark, str(folder), output), "seq", "paid_types"
    ) == {(0, "CASH"): 1, (2, "CASH"): 1}


def test_feed_table_can_be_partitioned_by_extract_date(spark, source, tmp_path):
    source.add(PAYMENTS, {}, {"seq": "2", "extract_date": SECOND})
    folder = tmp_path / "partitioned"
    for name, partition_by in (
        (PAYMENTS.name, ["extract_date"]),
        (PAYMENT_TYPES.name, None),
    ):
        (folder / f"{name}.parquet").mkdir(parents=True)
        rows = pq.read_table(source.folder / f"{name}.parquet")
        pq.write_to_dataset(rows, folder / f"{name}.parquet", partition_by)
    assert row_counts(
        open_feeds(spark, str(folder), [SECOND]).valid(PAYMENTS, "seq")
    ) == {(2,): 1}
    assert row_counts(label_new_payments(spark, str(folder)), "seq") == {
        (0,): 1,
        (2,): 1,
    }


def test_report_lines_are_split_at_every_comma(spark, source):
    content = b'h\nOwn Cup,,-7,-2.5,-3,-2.675,1/5/2020,extra\n\n"Tea, large",1,1,1,1,1,1/5/2020\nshort,1'
    source.land({"path": "discounts/a.csv", "content": content})
    rows, rejected = DISCOUNTS.read(spark, source.path)
    assert row_counts(rows, *DISCOUNTS.columns, "date_weeks") == {
        ("Own Cup", None, 7, 2, -3, 2.68, date(2020, 1, 5), "00"): 1
    }
    assert set(row_counts(rejected, "line_no", "problem", "bad_column")) == {
        (4, "invalid", "percent"),
        (5, "short", None),
    }


def test_quoted_csv_parsing_matches_csv_module(spark):
    rng = random.Random(0)
    tokens = ["x", "é ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    texts = [
        rng.choice(["a,b\n", '"b",c,a\r\n', "\na,b\n"])
        + "".join(rng.choices(tokens, k=25))
        for _ in range(300)
    ]
    texts.append('a,b\n"' + 'long "" \n' * 20_000 + '",x')

    expected, short_count = Counter(), 0
    for file_id, text in enumerate(texts):
        csv.field_size_limit(len(text) + 1)
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        complete_records = [
            dict(zip(header, record))
            for record in records
            if len(record) >= len(header)
        ]
        expected.update(
            (file_id, record["a"], record["b"]) for record in complete_records
        )
        short_count += len(records) - len(complete_records)

    files = create_df(
        spark,
        "file int, content binary",
        [*enumerate(map(str.encode, texts)), (-1, b"a,c\n1,2")],
    )
    rows, rejected = parse_csv(
        files, Layout("pairs", {"a": TEXT, "b": TEXT}), {"a": "a", "b": "b"}
    )
    assert row_counts(rows, "file", "a", "b") == expected
    assert row_counts(rejected, "problem") == {
        ("short",): short_count,
        ("missing_header",): 1,
    }


def test_landing_bucket_can_be_a_plain_folder(spark, tmp_path, output):
    bucket = tmp_path / "landing bucket"
    write(
        bucket / "tenders/week 1/a.csv",
        b"h\nCash,1,1,1,1,1/5/2020\nCash,x,1,1,1,1/5/2020",
    )
    write(bucket / "inbox/export (1).csv", b"content")
    write(
        bucket / "manifest.csv",
        b"path,title,date_text\ninbox/export (1).csv,Tender Media,1/5/2020",
    )
    export(bucket / "pos", FIRST, LINES.name, raw_line(LINES))

    counts = refresh_finance_reports(
        spark, str(bucket), output, only=["tenders", "stores"]
    )
    assert set(row_counts(counts)) == {("tenders", 1, 1, 1), ("stores", 0, 0, 0)}
    routes = route_reports(spark, str(bucket), output)
    assert row_counts(routes, "path", "target_name") == {
        ("inbox/export (1).csv", "TendersDailyDetails_2020_1_5.csv"): 1
    }
    assert row_counts(
        load_new_line_files(spark, str(bucket), output), "line_no", "plu"
    ) == {(2, "P1"): 1}
    assert row_counts(open_feeds(spark, str(bucket)).valid(LINES), "plu") == {
        ("P1",): 1
    }


def test_files_filtered_out_by_name_are_not_opened(spark, tmp_path, output, setting):
    setting("spark.sql.sources.binaryFile.maxLength", 200)
    bucket = tmp_path / "bucket"
    write(bucket / "kpi/100% a+b é_2020_1_5.csv", b"small")
    write(bucket / "pos/too large to read.txt", b"x" * 1000)
    export(bucket / "pos", FIRST, LINES.name, raw_line(LINES))
    delivered = deliver_files_of_day(
        spark, str(bucket), output, run_date=date(2020, 1, 5)
    )
    assert row_counts(delivered, "path", "size_bytes") == {
        ("kpi/100% a+b é_2020_1_5.csv", 5): 1
    }
    assert load_new_line_files(spark, str(bucket), output).count() == 1


@pytest.mark.parametrize("dump", [str, json.dumps])
def test_record_dump_round_trips(spark, dump):
    rng = random.Random(0)
    tokens = [
        "'",
        '"',
        "\\",
        "x41",
        "None",
        ": True,",
        "}",
        "\n",
        "\x00",
        "\xa0",
        "é",
        "🎂",
        chr(0xE0001),
        chr(0x2028),
    ]
    texts = [None, "", *("".join(rng.choices(tokens, k=5)) for _ in range(400))]
    rows = [
        (text, rng.choice([True, False, None]), 10**18 - 1, rng.choice([-0.5, 1e-10]))
        for text in texts
    ]
    schema = StructType.fromDDL("text string, flag boolean, whole bigint, price double")
    lines = create_df(
        spark, "line string", [(dump(dict(zip(schema.names, row))),) for row in rows]
    )
    assert row_counts(parse_record_dump(lines, schema).rows) == Counter(rows)


def test_record_dump_rejects_malformed_lines_and_schema_mismatches(spark):
    expected_rejected = {
        ("{'day': '2020-02-30'}", "day"),
        ("{'day': open('x')}", None),
        ("{'day': '2020", None),
    }
    lines = [
        "{'day': '2020-01-05', 'other': 1}",
        "{}",
        " ",
        *(line for line, _ in expected_rejected),
    ]
    rows, rejected = parse_record_dump(
        create_df(spark, "line string", zip(lines)), StructType.fromDDL("day date")
    )
    assert set(row_counts(rows)) == {(date(2020, 1, 5),), (None,)}
    assert set(row_counts(rejected)) == expected_rejected
