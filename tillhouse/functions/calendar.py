"""Calendar columns and date validation patterns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()

_ANY_YEAR = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"


def date_pattern(date_format: str) -> str:
    """Build a regex that matches valid dates in a format such as ``yyyy/MM/dd`` or ``M-d-yyyy``.

    It accounts for month lengths and leap years, so a row can be validated without casting any of its fields.
    """
    leading_zero = "0" if "MM" in date_format else "0?"
    cases = [
        {
            "y": _ANY_YEAR,
            "M": f"{leading_zero}[1-9]|1[0-2]",
            "d": f"{leading_zero}[1-9]|1[0-9]|2[0-8]",
        },
        {"y": _ANY_YEAR, "M": f"{leading_zero}[13-9]|1[0-2]", "d": "29|30"},
        {"y": _ANY_YEAR, "M": f"{leading_zero}[13578]|1[02]", "d": "31"},
        {"y": _LEAP_YEAR, "M": f"{leading_zero}2", "d": "29"},
    ]
    template = re.sub(r"([yMd])\1*", r"(?:{\1})", date_format)
    return "(?:" + "|".join(template.format(**case) for case in cases) + ")"


def day_name(date_column: str) -> Column:
    """Return the English weekday name, regardless of the session's locale and time zone."""
    day_literals = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return F.expr(f"elt(weekday({quoted(date_column)}) + 1, {day_literals})")


def week_of_year(date_column: str) -> Column:
    """Return the two-digit week number: ``01`` starts on the year's first Monday and earlier days are in ``00``.

    This differs from the ISO week returned by ``weekofyear``, which can belong to an adjacent year.
    """
    week_sql = (
        f"(dayofyear({quoted(date_column)}) + 6 - weekday({quoted(date_column)})) div 7"
    )
    return F.expr(f"lpad(CAST({week_sql} AS string), 2, '0')")


def month_number(column_name: str) -> Column:
    """Convert a full English month name (case-insensitive) to 1-12, or null if it is not recognised."""
    month_literals = ", ".join(f"'{month.lower()}'" for month in MONTH_NAMES)
    return F.expr(
        f"nullif(array_position(array({month_literals}), lower({quoted(column_name)})), 0)"
    )


def calendar_column_names(prefix: str = "", week: str = "week") -> tuple[str, ...]:
    """Return the names of a table's five calendar columns."""
    return tuple(prefix + part for part in ("year", "month", "day", "dayname", week))


def with_calendar_columns(
    df: DataFrame, date_column: str, output_columns: Sequence[str]
) -> DataFrame:
    """Add year, month, day, day name and week as string columns; all are null for a null date."""
    date_parts = [
        F.expr(f"CAST({part}({quoted(date_column)}) AS string)")
        for part in ("year", "month", "day")
    ]
    return df.withColumns(
        dict(
            zip(
                output_columns,
                [*date_parts, day_name(date_column), week_of_year(date_column)],
                strict=True,
            )
        )
    )
