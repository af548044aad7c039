"""Generate a randomised source with frequent data quality problems of every kind.

Keys have low cardinality, so every join encounters duplicates, ties, blanks and nulls. All values,
including the corrupted text, are synthetic.
"""

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

from tests.support.source import FIRST, SECOND, Source, format_timestamp
from tillhouse.functions import fields
from tillhouse.jobs.routing import DATA_SETS
from tillhouse.sources.feed_layouts import (
    ALL_FEEDS,
    BRANCHES,
    EXTRACT_DATE_COLUMN,
    HEADERS,
    LINES,
    PAYMENT_TYPES,
    TICKETS,
    Feed,
)
from tillhouse.sources.reports import STORES

_RECEIPTS = [f"R{number}" for number in range(40)] + ["", " R1", "r2"]
_BRANCHES = ["001", "001", "001", "002", "002", "003", "004", "999", " 001", "", None]
_TEXTS = [
    "",
    "",
    None,
    " ",
    "NULL",
    "None",
    "a",
    "B",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
]
_TEXTS += ['it\'s "so" \\', "🎂", "\ufffd", " x\t"]
_NUMBERS = [
    "0",
    "-0.0",
    "1",
    "1.00",
    "+2.",
    ".5",
    "-2.5",
    "0.1",
    "0.2",
    "2.675",
    "99999999.9999999999",
]
_DAYS = [
    date(2019, 12, 31),
    date(2020, 1, 5),
    date(2020, 1, 6),
    date(2020, 1, 13),
    date(2020, 2, 29),
]
_SITES = ["S1", "S2", "s1", ""]

_VALID_VALUES = {
    None: _TEXTS,
    fields.INTEGER.pattern: ["0", "0", "0", "1", "+1", "02"],
    fields.NUMBER.pattern: _NUMBERS,
    fields.TIMESTAMP.pattern: [
        format_timestamp(day, hour) for day in _DAYS for hour in (0, 18)
    ],
    fields.DATE.pattern: [day.isoformat() for day in _DAYS],
    fields.TIME.pattern: [
        "00:00:00.000000000",
        "09:15:00.000000000",
        "23:59:59.999999000",
        "09:14:59.500000000",
    ],
}
_INVALID_VALUES = [
    *(
        None,
        "",
        " ",
        "NULL",
        "1,5",
        "1e3",
        "--5",
        ".",
        "١",
        "1|1",
        "\x011",
        "1234567890123456789",
        "0.12345678901",
    ),
    *(
        "2019/02/29 00:00:00.000000000",
        "2020/01/05 24:00:00.000000000",
        "2020/01/05 09:15:30.123456789",
    ),
    *("2020-04-31", "9:15:30.000000000", "2/30/2020"),
]
_PADDING = ["{}"] * 12 + [" {}", "{}\t", "\xa0{}\u3000"]
_VALUE_POOLS = {
    "transaction_number": _RECEIPTS,
    "st_trans_num_return": [*_RECEIPTS, "gone", None],
    "branch_id": _BRANCHES,
    "st_branch_id": [*_BRANCHES, "005"],
    "cash_register_id": ["01"] * 8 + ["1", None],
    "order_id": [str(number) for number in range(6)],
    "stdetail_seq": [str(number) for number in range(9)] + ["01"],
    "stdetail_flag_void": ["0"] * 6 + ["1"],
    "plu": ["P1", "P1", "P2", "P2", " P2 ", "P3", "P4", "SCCRM01", "", None],
    "dorder_upref": ["", "", None, "M1", " M2"],
    "price": ["0", "0", "1", "2", "0.1"],
    "dtype": ["IN", "OUT", "OUT ", "", None],
    "type_trans": ["SALE", "SALE", "REFUND", " ", None],
    "payment_types": ["1", "2", "3", "4", "5", "9"],
    "st_customer_id": [f"C{number}" for number in range(20)] + ["", None, " C1"],
    "card_number": [f"C{number}" for number in range(20)] + ["", " ", None, "C1 "],
    "card_no": ["E1", "E2", " "],
    "branch_sap": _SITES,
}

# Field types for each report: t (text), s (site), M (month name), i (integer), n (number), or a date format.
_REPORT_FORMATS = {
    "discounts": "t n i n i n {m}/{d}/{y}",
    "tenders": "t n n i n {m}/{d:02}/{y}",
    "kpi": "s t {m:02}-{d}-{y} n i i i i i i n i",
    "order_types": "{y}-{m}-{d} t t t i s",
    "takeaway": "{y}-{m:02}-{d:02} i t i t i t t i i s",
    "sales_mix": "t t t i i i n n n n {m}/{d}/{y}",
    "budget": "s t {d}/{m}/{y} n t t t {y} {m} n i n n n",
    "forecast": "s t t t t t i n n n n M {y}",
}
_REPORT_POOLS = {
    "t": [text or "" for text in _TEXTS],
    "s": _SITES,
    "M": ["January", "FEBRUARY", "december", "Jan"],
    "i": ["0", "7", "-3", "+4", "007"],
    "n": [*_NUMBERS, "1.5", "2.5", "-0.5", "1.005", "-1.015", "0.0050000001"],
}


def build_messy_source(folder: Path, seed: int) -> Source:
    rng = random.Random(seed)
    source = Source(folder)
    for feed in ALL_FEEDS:
        source.add(feed, *_feed_rows(rng, feed))
    files = [
        *_report_files(rng),
        *_store_files(rng),
        *_export_files(rng),
        *_inbox_files(rng),
    ]
    source.land(
        *[file | {"landed_at": datetime(2020, 3, rng.randint(1, 2))} for file in files]
    )
    return source


def _feed_rows(rng: random.Random, feed: Feed) -> list[dict]:
    if feed is BRANCHES:
        return [
            _random_row(rng, feed) | {"branch_id": code}
            for code in ("001", "002", "003", "004", "005", "")
        ]
    if feed is PAYMENT_TYPES:
        return [
            _random_row(rng, feed) | {"payment_types": code}
            for code in ("1", "01", "2", " 2", "3", "4", "5", "x")
        ]
    rows = [
        _random_row(rng, feed)
        for _ in range({LINES: 260, HEADERS: 80}.get(feed, 90 if feed.growing else 12))
    ]
    duplicates = [
        row | ({EXTRACT_DATE_COLUMN: SECOND} if feed.growing else {})
        for row in rng.sample(rows, len(rows) // 8)
    ]
    return rows + duplicates


def _random_row(rng: random.Random, feed: Feed) -> dict:
    row = {}
    for name, field_type in feed.fields.items():
        pool = _VALUE_POOLS.get(name, _VALID_VALUES[field_type.pattern])
        value = rng.choice(pool[2:5] if name == "sales_date" else pool)
        row[name] = rng.choice(_PADDING).format(value) if field_type.pattern else value
    while rng.random() < 0.15:
        row[rng.choice(list(row))] = rng.choice(_INVALID_VALUES)
    first_column = next(iter(row))
    row[first_column] = row[first_column] or ""
    return row | (
        {EXTRACT_DATE_COLUMN: rng.choice([FIRST, FIRST, SECOND])}
        if feed.growing
        else {}
    )


def _text_file(rng: random.Random, records: list[list[str]], separator: str) -> bytes:
    lines = [b"the,header|line"]
    for record in records:
        line = separator.join(
            rng.choice([record] * 10 + [record[:-1], [*record, "extra"]])
        ).encode()
        if rng.random() < 0.15:
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice([b"\xe9", b"\xff\xa0", b"\xed\xa0\x80", b"\xf0\x9f"])
                + line[offset:]
            )
        lines += rng.choice(
            [[line]] * 10 + [[line, line], [line, b""], [b" ", line], [b"\xff", line]]
        )
    return rng.choice([b"\n", b"\r\n"]).join(lines + rng.choice([[], [b""]]))


def _report_files(rng: random.Random) -> list[dict]:
    def random_record(field_specs: str) -> list[str]:
        day = rng.choice(_DAYS)
        values = [
            rng.choice(
                _REPORT_POOLS.get(spec)
                or [spec.format(y=day.year, m=day.month, d=day.day)]
            )
            for spec in field_specs.split()
        ]
        if rng.random() < 0.3:
            values[rng.randrange(len(values))] = rng.choice(
                [rng.choice(_INVALID_VALUES) or "", ""]
            )
        return [rng.choice(_PADDING).format(value) for value in values]

    files = [
        {"path": "kpi/empty.csv"},
        {"path": "kpis/elsewhere_2020_2_29", "content": b"h\n1,2"},
    ]
    for folder, field_specs in _REPORT_FORMATS.items():
        for name in ("a_2020_2_29.csv", "b.c_02020_02_029.txt", "a_2020_2_28.csv"):
            layout = (
                field_specs.replace("{d}/{m}/{y}", "{y}-{m}-{d}")
                if name.startswith("b")
                else field_specs
            )
            content = _text_file(rng, [random_record(layout) for _ in range(25)], ",")
            files.append({"path": f"{folder}/{name}", "content": content})
    return files


def _store_files(rng: random.Random) -> list[dict]:
    pools = {
        "Site Code": _SITES,
        "Region No.": ["1", "2"],
        "District No.": ["1", "2", ""],
        "Opening Date": [
            "2013-08-25 00:00:00",
            "2016-02-29",
            "2013-8-5",
            "",
            "",
            " ",
            "2013-8-5 0:00",
            "soon",
        ],
    }
    texts = ["", " a ", "a,b", 'the "annex"', "two\nlines", "two\r\n\r\nlines", "é"]
    files = []
    for num_missing in (0, 0, 0, 1):
        headers = rng.sample(
            list(STORES.headers), len(STORES.headers) - num_missing
        ) + ["Remarks"]
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(headers)
        for _ in range(12):
            record = [rng.choice(pools.get(header, texts)) for header in headers]
            writer.writerows(
                rng.choice(
                    [[record]] * 5 + [[record[:-1]], [[*record, "extra"]], [[], record]]
                )
            )
        files.append(
            {"path": "stores/Store list.csv", "content": buffer.getvalue().encode()}
        )
    return [*files, {"path": "stores/empty.csv"}]


def _export_files(rng: random.Random) -> list[dict]:
    files = [{"path": "pos/data_source_20191201/notes.txt", "content": b"a\nnote"}]
    for day, exported_at in (
        ("20191201", "20191202_002038"),
        ("20191201", "20191232_000000"),
        ("20200111", "x"),
    ):
        for feed in (LINES, TICKETS):
            records = [
                [row[name] or "" for name in feed.fields]
                for row in (_random_row(rng, feed) for _ in range(30))
            ]
            path = f"pos/data_source_{day}/u1/data_source_{day}_{feed.name}_{exported_at}.txt"
            files.append({"path": path, "content": _text_file(rng, records, "|")})
    return files


def _inbox_files(rng: random.Random) -> list[dict]:
    titles = [*DATA_SETS, "daily discounts", "Tender Media ", None]
    date_texts = [
        "2/29/2020",
        "02/30/20",
        " 2/29/2020",
        "2/1/2020 - 2/29/2020 ",
        "1-2/2/2-3",
        "2/29/2020\n",
        "",
        None,
    ]
    return [
        {
            "path": "inbox/export.csv",
            "title": rng.choice(titles),
            "date_text": rng.choice(date_texts),
            "content": b"x",
        }
        for _ in range(120)
    ]
