"""Parser for standard CSV that resolves columns from each file's own header.

Spark's CSV reader applies one column order to all files in a load, so records and fields are matched with
regular expressions instead. Quoted fields may contain commas, line breaks and doubled quotes.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import decode_utf8, quoted
from tillhouse.operators.columns import with_column_computed_once
from tillhouse.sources.layout import Layout, ParseResult

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Only a leading quote opens a quoted field; a quote elsewhere in an unquoted field is a literal character.
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_FIELD_PATTERN = rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def _field_values_sql(record_sql: str) -> str:
    """Return SQL that splits one record into an array of unquoted field values."""
    quoted_content, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), concat(replace({quoted_content}, '""', '"'), {suffix}), field)"""
    return f"transform(regexp_extract_all(concat(',', {record_sql}), r',({_FIELD_PATTERN})', 1), field -> {unquoted})"


def _split_records(files_df: DataFrame, headers: list[str]) -> DataFrame:
    """Return one row per data record, with its ``values`` and the ``positions`` of ``headers``."""
    metadata_columns = [quoted(name) for name in files_df.columns if name != "content"]
    records_sql = f"array_remove(regexp_extract_all({decode_utf8('content')}, r'{_RECORD_PATTERN}', 1), '')"
    data_rows_sql = (
        "transform(slice(records, 2, size(records)), (line, position) ->"
        f" struct(CAST(position + 2 AS bigint), line, {_field_values_sql('line')}))"
    )
    records_df = files_df.selectExpr(*metadata_columns, f"{records_sql} AS records")
    return (
        with_column_computed_once(
            records_df, "header", F.expr(_field_values_sql("get(records, 0)"))
        )
        .withColumn(
            "positions",
            F.transform(F.lit(headers), lambda name: F.array_position("header", name)),
        )
        .selectExpr(*metadata_columns, "positions", "size(header) AS width", "records")
        .selectExpr(
            *metadata_columns,
            "positions",
            "width",
            f"inline({data_rows_sql}) AS (line_no, line, values)",
        )
    )


def parse_csv(
    files_df: DataFrame, layout: Layout, headers: Mapping[str, str]
) -> ParseResult:
    """Parse ``files_df`` into typed and rejected rows; ``headers`` maps each required header to a ``layout`` field.

    ``line_no`` counts records, with the header as 1. If a required header is missing, the whole file is rejected.
    """
    metadata_columns = [
        *(name for name in files_df.columns if name != "content"),
        "line_no",
    ]
    field_exprs = [
        f"get(values, CAST(positions[{index}] AS int) - 1) AS {quoted(name)}"
        for index, name in enumerate(headers.values())
    ]
    structure_error_sql = (
        "CASE WHEN array_contains(positions, 0) THEN 'missing_header'"
        " WHEN size(values) < width THEN 'short' END AS misshapen"
    )
    raw_df = _split_records(files_df, list(headers)).selectExpr(
        *map(quoted, metadata_columns), "line", structure_error_sql, *field_exprs
    )
    is_valid = f"misshapen IS NULL AND {layout.is_valid}"
    return ParseResult(
        rows=layout.typed(
            raw_df.filter(is_valid), [*metadata_columns, *layout.columns]
        ),
        rejected=raw_df.filter(f"NOT ({is_valid})").selectExpr(
            *map(quoted, metadata_columns),
            "line",
            f"if(misshapen IS NULL, get({layout.failures}, 0).name, NULL) AS bad_column",
            "coalesce(misshapen, 'invalid') AS problem",
        ),
    )
