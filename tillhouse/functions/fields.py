"""Field types that define how raw strings are validated and converted to typed values."""

from collections.abc import Callable
from dataclasses import dataclass

from tillhouse.functions.calendar import date_pattern
from tillhouse.functions.text import matches, trimmed


@dataclass(frozen=True)
class FieldType:
    """A field's parsing rules. ``convert`` maps SQL for a valid raw string to SQL for its typed value.

    ``pattern`` must match the entire raw string; a type without one accepts any value, including null.
    Conversions never raise, because Spark may evaluate them before the row is validated.
    """

    convert: Callable[[str], str]
    pattern: str | None = None

    def then(self, template: str) -> "FieldType":
        """Return a field type that applies an SQL template such as ``bround({}, 2)`` to the converted value."""
        return FieldType(lambda raw: template.format(self.convert(raw)), self.pattern)


def _padded_pattern(pattern: str) -> str:
    return rf"\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+"


def _number_converter(sql_type: str) -> Callable[[str], str]:
    """Build a numeric converter. Casts already ignore ASCII whitespace, so the costlier trim is a rare fallback."""
    return (
        lambda raw: f"coalesce(try_cast({raw} AS {sql_type}), try_cast({trimmed(raw)} AS {sql_type}))"
    )


def _extract_fixed_width(
    raw: str, first_separator: str, digits_before: int, length: int
) -> str:
    """Return SQL that extracts a fixed-width value from a padded string by locating its first separator."""
    return (
        f"substr({raw}, instr({raw}, '{first_separator}') - {digits_before}, {length})"
    )


def _timestamp_converter(sql_type: str, length: int) -> Callable[[str], str]:
    return (
        lambda raw: f"try_cast(replace({_extract_fixed_width(raw, '/', 4, length)}, '/', '-') AS {sql_type})"
    )


_DIGITS_PATTERN = "[0-9]{1,18}+"
_NUMBER_PATTERN = _padded_pattern(
    r"[+-]?+(?:[0-9]{1,15}+(?:\.[0-9]{0,10}+)?+|\.[0-9]{1,10}+)"
)
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}000"
_TIMESTAMP_PATTERN = _padded_pattern(f"{date_pattern('yyyy/MM/dd')} {_TIME_PATTERN}")

TEXT = FieldType(lambda raw: raw)
TRIMMED = FieldType(trimmed)
# A string field that is excluded from tables unless a job selects it by name.
UNUSED = FieldType(lambda raw: raw)

INTEGER = FieldType(
    _number_converter("bigint"), _padded_pattern(f"[+-]?+{_DIGITS_PATTERN}")
)
# Adding zero normalises -0.0 to 0.0.
NUMBER = FieldType(_number_converter("double"), _NUMBER_PATTERN).then("({} + 0)")
# Preserves the source precision for exact sums, comparisons and rounding.
DECIMAL = FieldType(_number_converter("decimal(25, 10)"), _NUMBER_PATTERN)
ROUNDED_INTEGER = DECIMAL.then("CAST(bround({}, 0) AS bigint)")
ROUNDED_TWO_PLACES = DECIMAL.then("CAST(bround({}, 2) AS double)")
DIGITS_OR_NULL = FieldType(
    lambda raw: f"if({matches(raw, _padded_pattern(_DIGITS_PATTERN))}, {INTEGER.convert(raw)}, NULL)"
)

# The tills write timestamps as yyyy/MM/dd HH:mm:ss.SSSSSS000.
TIMESTAMP = FieldType(_timestamp_converter("timestamp_ntz", 26), _TIMESTAMP_PATTERN)
TIMESTAMP_DATE = FieldType(_timestamp_converter("date", 10), _TIMESTAMP_PATTERN)
TIMESTAMP_TIME = FieldType(
    lambda raw: _extract_fixed_width(raw, ":", 2, 8), _TIMESTAMP_PATTERN
)
DATE = FieldType(
    lambda raw: f"try_cast({_extract_fixed_width(raw, '-', 4, 10)} AS date)",
    _padded_pattern(date_pattern("yyyy-MM-dd")),
)
TIME = FieldType(
    lambda raw: f"replace({_extract_fixed_width(raw, ':', 2, 15)}, '.000000', '')",
    _padded_pattern(_TIME_PATTERN),
)

# Accepts an empty string or a date in the first ten characters, e.g. a spreadsheet date followed by a time.
LEADING_DATE = FieldType(
    lambda raw: f"try_cast(left({raw}, 10) AS date)",
    f"|{date_pattern('yyyy-M-d')}|{date_pattern('yyyy-MM-dd')}(?s:.*)",
)


def absolute(field_type: FieldType) -> FieldType:
    """Return a variant of ``field_type`` that ignores the minus sign."""
    return FieldType(
        lambda raw: field_type.convert(f"replace({raw}, '-', '')"), field_type.pattern
    )


def optional(field_type: FieldType) -> FieldType:
    """Return a variant of ``field_type`` that accepts an empty field and converts it to null."""
    return FieldType(
        lambda raw: f"if({raw} = '', NULL, {field_type.convert(raw)})",
        f"{field_type.pattern}|{_padded_pattern('')}",
    )


def formatted_date(date_format: str, *fallback_formats: str) -> FieldType:
    """Return a field type that parses a date using the first matching format."""
    pattern = _padded_pattern(date_pattern(date_format))
    primary_type = FieldType(
        lambda raw: f"try_to_date({trimmed(raw)}, '{date_format}')", pattern
    )
    if not fallback_formats:
        return primary_type
    fallback_type = formatted_date(*fallback_formats)
    return FieldType(
        lambda raw: f"if({matches(raw, pattern)}, {primary_type.convert(raw)}, {fallback_type.convert(raw)})",
        f"{pattern}|{fallback_type.pattern}",
    )


def timestamp_sql(raw_date: str, raw_time: str) -> str:
    """Return SQL that combines a raw ``DATE`` field and a raw ``TIME`` field into a timestamp."""
    return f"try_cast(concat({_extract_fixed_width(raw_date, '-', 4, 10)}, ' ', {_extract_fixed_width(raw_time, ':', 2, 15)}) AS timestamp_ntz)"
