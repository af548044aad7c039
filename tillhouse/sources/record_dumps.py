"""Parser for text dumps with one record per line, as JSON or as the ``repr`` of a flat Python ``dict``.

Legacy scripts wrote their results in the latter format. Reading them lets a team backfill its history or compare
it with these jobs' output. Lines are converted to JSON and parsed by Spark; they are never evaluated as code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.text import quoted
from tillhouse.operators.columns import with_column_computed_once
from tillhouse.sources.layout import ParseResult

_STRING_LITERAL_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_PYTHON_TO_JSON_LITERALS = {"None": "null", "True": "true", "False": "false"}
# Matches an escape sequence that JSON does not support, any other escape, or a run of unescaped characters.
_STRING_TOKEN_PATTERN = (
    r"\\x\p{XDigit}{2}|\\U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4}|\\.?|[^\\]+"
)
_CORRUPT_RECORD_COLUMN = "_malformed"


def parse_record_dump(lines_df: DataFrame, schema: StructType) -> ParseResult:
    """Parse the ``line`` column using ``schema``. Missing keys become null and undeclared keys are ignored.

    A line is rejected if it is malformed or if any of its values cannot be cast to the declared type.
    """
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    options = {
        "allowSingleQuotes": "true",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    lines_df = _with_json(lines_df.select("line").filter(F.col("line").rlike(r"\S")))
    records_df = with_column_computed_once(
        lines_df, "record", F.from_json("json", string_schema, options)
    )

    raw_values = {field.name: F.col(f"record.{quoted(field.name)}") for field in schema}
    typed_values = {
        field.name: raw_values[field.name].try_cast(field.dataType) for field in schema
    }
    cast_failures = [
        F.when(raw_values[name].isNotNull() & value.isNull(), name)
        for name, value in typed_values.items()
    ]
    checked_df = records_df.withColumn("bad_column", F.coalesce(*cast_failures))
    is_valid = (
        F.col(f"record.{_CORRUPT_RECORD_COLUMN}").isNull()
        & F.col("bad_column").isNull()
    )
    return ParseResult(
        rows=checked_df.filter(is_valid).select(
            [value.alias(name) for name, value in typed_values.items()]
        ),
        rejected=checked_df.filter(~is_valid).select("line", "bad_column"),
    )


def _with_json(lines_df: DataFrame) -> DataFrame:
    """Add a ``json`` column with Python literals and escapes converted to JSON. Spark accepts single quotes as is."""
    escaped = F.array_join(
        F.transform(
            F.regexp_extract_all("line", F.lit(_STRING_TOKEN_PATTERN), 0),
            _to_json_escape,
        ),
        "",
    )
    lines_df = lines_df.withColumn(
        "json", F.when(F.col("line").contains("\\"), escaped).otherwise(F.col("line"))
    )
    json_text = F.col("json")
    for python_literal, json_literal in _PYTHON_TO_JSON_LITERALS.items():
        # Each match starts where the previous one ended and skips quoted strings, leaving their contents unchanged.
        replaced = F.regexp_replace(
            json_text,
            rf"""\G((?:{_STRING_LITERAL_PATTERN}|[^'"{python_literal[0]}]++)*+){python_literal}""",
            f"$1{json_literal}",
        )
        lines_df = lines_df.withColumn(
            "json",
            F.when(json_text.contains(python_literal), replaced).otherwise(json_text),
        )
    return lines_df


def _to_json_escape(piece: Column) -> Column:
    hex_digits = F.substring(piece, 3, 8)
    return (
        F.when(piece.startswith("\\x"), F.concat(F.lit("\\u00"), hex_digits))
        .when(piece.startswith("\\U00"), F.decode(F.unhex(hex_digits), "UTF-32"))
        .otherwise(piece)
    )
