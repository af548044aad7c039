"""String cleaning helpers.

Helpers used in wide projections take and return SQL strings, so a feed's thirty conversions are sent to
Spark in one ``selectExpr`` instead of hundreds of calls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
REPLACEMENT_CHARACTER = "\ufffd"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def trimmed(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``.

    Trimming is slower with a larger character set, so ASCII values use only the ASCII whitespace characters.
    """
    return (
        f"if(length({text}) = octet_length({text}),"
        f" btrim({text}, '{ASCII_WHITE_SPACE}'), btrim({text}, '{WHITE_SPACE}'))"
    )


def decode_utf8(content: str) -> str:
    """Return SQL that decodes ``content`` as UTF-8, dropping invalid bytes and replacement characters."""
    return f"replace(make_valid_utf8(CAST({content} AS string)), '{REPLACEMENT_CHARACTER}', '')"


def matches(text: str, pattern: str) -> str:
    """Return an SQL predicate that checks whether ``text`` fully matches ``pattern``; false for null."""
    return rf"coalesce({text} RLIKE r'\A(?:{pattern})\z', false)"


def is_non_empty(name: str) -> Column:
    """Return a predicate that selects rows where a string column is neither null nor empty."""
    return F.expr(f"{quoted(name)} <> ''")


def filled(name: str) -> Column:
    """Convert a column's empty strings to null so that aggregates ignore them."""
    return F.expr(f"nullif({quoted(name)}, '')")


def empty_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null in every string column. Whitespace-only values are unchanged."""
    return df.withColumns(
        {name: filled(name) for name, dtype in df.dtypes if dtype == "string"}
    )
