"""Test field types, calendar columns and text cleaning against plain Python equivalents."""

import random
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.frames import row_counts, create_df
from tillhouse.functions import fields
from tillhouse.functions.calendar import calendar_column_names, with_calendar_columns
from tillhouse.functions.text import WHITE_SPACE, decode_utf8, empty_to_null, matches

REJECTED = "rejected"


def parse(spark, field_type, texts):
    """Map each string to its parsed value or ``REJECTED``. Rejected strings are converted too, which must not raise."""
    accepted_expr = matches("raw", field_type.pattern) if field_type.pattern else "true"
    value_expr = field_type.convert("raw")
    df = create_df(spark, "raw string", [(text,) for text in texts]).selectExpr(
        "raw",
        f"{accepted_expr} AS accepted",
        f"if({accepted_expr}, {value_expr}, NULL) AS value",
        f"string({value_expr})",
    )
    return {row.raw: row.value if row.accepted else REJECTED for row in df.collect()}


CASES = {
    "integer": (
        fields.INTEGER,
        {" 12 ": 12, "-5": -5, "+007\xa0": 7, "9" * 18: 10**18 - 1},
        ["1.0", "", None, "9" * 19, "1 2", "٣", "\x001", "1\x1f"],
    ),
    "number": (
        fields.NUMBER,
        {".50": 0.5, "5.": 5.0, "-1.25\t": -1.25, "\u3000+3": 3.0},
        [".", "1e3", "1,5", "NaN", "Infinity", "1d", "1" * 16, "0." + "1" * 11],
    ),
    "exact": (
        fields.DECIMAL,
        {"999999999999999.9999999999": Decimal("999999999999999.9999999999")},
        ["-"],
    ),
    "whole": (
        fields.ROUNDED_INTEGER,
        {"0.5": 0, "1.5": 2, "2.5": 2, "-2.5": -2, "2.5000000001": 3},
        [""],
    ),
    "two places": (
        fields.ROUNDED_TWO_PLACES,
        {"2.675": 2.68, "1.005": 1.0, "-1.015": -1.02},
        ["x"],
    ),
    "absolute": (fields.absolute(fields.INTEGER), {"-3": 3}, ["-9223372036854775808"]),
    "optional": (
        fields.optional(fields.INTEGER),
        {"": None, " ": None, "4": 4},
        ["NULL"],
    ),
    "digits or null": (
        fields.DIGITS_OR_NULL,
        {" 12 ": 12, "0": 0, "-5": None, "+5": None, "1.0": None, "": None},
        [],
    ),
    "stamp": (
        fields.TIMESTAMP,
        {"\t2020/02/29 23:59:59.123456000 ": datetime(2020, 2, 29, 23, 59, 59, 123456)},
        [
            "2020/02/29 23:59:60.000000000",
            "2020/02/29 01:02:03.123456789",
            "2020-02-29 01:02:03.123456000",
        ],
    ),
    "stamp date": (
        fields.TIMESTAMP_DATE,
        {"\xa01900/01/01 23:00:00.000000000": date(1900, 1, 1)},
        [
            "1900/02/29 00:00:00.000000000",
            "0000/01/01 00:00:00.000000000",
            "2020/1/5 00:00:00.000000000",
        ],
    ),
    "stamp time": (
        fields.TIMESTAMP_TIME,
        {"2020/01/05 10:11:12.999999000": "10:11:12"},
        [],
    ),
    "day": (
        fields.DATE,
        {"\xa02020-01-05": date(2020, 1, 5)},
        ["2020-1-5", "2020-01-05 00:00"],
    ),
    "clock": (
        fields.TIME,
        {"10:00:00.000000000": "10:00:00", " 10:00:00.500000000": "10:00:00.500000"},
        ["24:00:00.000000000", "10:00:00"],
    ),
    "date with fallback": (
        fields.formatted_date("d/M/yyyy", "yyyy-M-d"),
        {
            "31/12/2020": date(2020, 12, 31),
            "1/2/2020": date(2020, 2, 1),
            " 2020-1-02": date(2020, 1, 2),
        },
        ["12/31/2020", "1/2/20"],
    ),
    "leading date": (
        fields.LEADING_DATE,
        {
            "": None,
            "2013-08-25 00:00:00": date(2013, 8, 25),
            "2013-8-5": date(2013, 8, 5),
        },
        [" ", " 2013-08-25", "2013-8-5 00:00"],
    ),
    "trimmed": (
        fields.TRIMMED,
        {" a b\t": "a b", "\xa0é \x85": "é", "\u200ba": "\u200ba", "": "", None: None},
        [],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_field_type(spark, case):
    field_type, valid_cases, invalid_inputs = CASES[case]
    assert parse(
        spark, field_type, [*valid_cases, *invalid_inputs]
    ) == valid_cases | dict.fromkeys(invalid_inputs, REJECTED)


def test_only_valid_calendar_dates_are_accepted(spark):
    def parse_with_strptime(text):
        try:
            return datetime.strptime(text, "%m/%d/%Y").date()
        except ValueError:
            return REJECTED

    texts = [
        f"{month}/{day:0{width}}/2021"
        for month in range(14)
        for day in range(33)
        for width in (1, 2)
    ]
    texts += [f"02/29/{year}" for year in range(1890, 2110)]
    assert parse(spark, fields.formatted_date("M/d/yyyy"), texts) == {
        text: parse_with_strptime(text) for text in texts
    }


def test_rounding_is_half_even_on_exact_decimal_value(spark):
    texts = [str(Decimal(thousandths) / 1000) for thousandths in range(-3000, 3000, 5)]
    assert parse(spark, fields.ROUNDED_TWO_PLACES, texts) == {
        text: float(round(Decimal(text), 2)) for text in texts
    }
    assert parse(spark, fields.ROUNDED_INTEGER, texts) == {
        text: round(Decimal(text)) for text in texts
    }


def test_calendar_columns_match_python_over_28_year_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(28 * 366)]
    df = with_calendar_columns(
        create_df(spark, "d date", [(day,) for day in [*days, None]]),
        "d",
        calendar_column_names(),
    )
    expected = {
        (day, str(day.year), str(day.month), str(day.day), f"{day:%A}", f"{day:%W}")
        for day in days
    }
    assert set(row_counts(df)) == expected | {(None,) * 6}


def test_whitespace_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
        - information_separators
    )


def test_decoding_drops_exactly_the_undecodable_bytes(spark):
    # Synthetic text, deliberately corrupted for the test.
    rng = random.Random(0)
    fragments = [
        b"a",
        b"\xe9",
        b"\xc3",
        b"\xa9",
        b"\xf0\x9f",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        *map(str.encode, "é€🎂\ufffd"),
    ]
    contents = {b"".join(rng.choices(fragments, k=6)) for _ in range(500)}
    df = create_df(spark, "content binary", [(content,) for content in contents])
    for content, text in df.selectExpr("content", decode_utf8("content")).collect():
        assert text == content.decode(errors="ignore").replace("\ufffd", "")


def test_only_the_empty_string_becomes_null(spark):
    df = create_df(
        spark, "text string, number int", [("", 0), (" ", 1), ("NULL", 2), (None, 3)]
    )
    assert set(row_counts(empty_to_null(df))) == {
        (None, 0),
        (" ", 1),
        ("NULL", 2),
        (None, 3),
    }
