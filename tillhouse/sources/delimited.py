"""Parsing of unquoted delimited text. Fields are positional, and the first line of every file is a header."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.text import decode_utf8, quoted
from tillhouse.operators.columns import with_column_computed_once
from tillhouse.sources.layout import Layout, ParseResult


def read_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read text files for ``extract_text_data_lines``. Filters on ``_metadata`` prune files without opening them."""
    return reader.text(paths, lineSep="\n")


def extract_text_data_lines(
    text_df: DataFrame, *lineage_cols: Column | str, numbered: bool = False
) -> DataFrame:
    """Return ``lineage_cols``, ``dropped_bytes`` and ``line`` for each data line. Supports files of any size.

    Large files are read in parallel splits, so only the first line of the first split is dropped as the header.
    If ``numbered`` is set, also return ``line_no``, which requires counting the lines in all but a file's last split.
    """
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    lines = text_df.select(*lineage_cols, split, "value").withColumn(
        "line_no", _row_number_in_split(F.xxhash64("split"))
    )
    lines = lines.filter("line_no > 1 OR split.file_block_start > 0")
    lines = _add_split_offsets(lines, text_df) if numbered else lines.drop("line_no")
    lines = with_column_computed_once(
        lines, "text", F.expr(decode_utf8("value"))
    ).withColumns(
        {
            "dropped_bytes": F.expr("bigint(octet_length(value) - octet_length(text))"),
            "line": F.expr(
                r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
            ),
        }
    )
    return lines.filter(r"text NOT IN ('', '\r')").drop("split", "value", "text")


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into lines with a ``line_no``, skipping the header and empty lines."""
    return _explode_with_line_numbers(
        files, rf"split({decode_utf8('content')}, r'\r?\n')"
    ).filter("line <> ''")


def extract_data_lines_with_dropped_bytes(files: DataFrame) -> DataFrame:
    """Like ``extract_data_lines``, but add ``dropped_bytes``, the number of bytes per line discarded in decoding."""
    # Latin-1 maps every byte to one character, so the content can be split into lines before UTF-8 decoding.
    raw_df = _explode_with_line_numbers(
        files, r"split(decode(content, 'ISO-8859-1'), r'(?<=\n)')"
    )
    lines = with_column_computed_once(
        raw_df, "text", F.expr(decode_utf8("encode(line, 'ISO-8859-1')"))
    ).withColumns(
        {
            "dropped_bytes": (F.length("line") - F.octet_length("text")).cast("bigint"),
            "line": F.regexp_replace("text", r"\r?\n\z", ""),
        }
    )
    return lines.drop("text").filter("line <> ''")


def split_fields(lines: DataFrame, layout: Layout, separator: str) -> DataFrame:
    """Split each ``line`` into the layout's raw fields, and flag lines with too few fields as ``short``."""
    tokenized_df = with_column_computed_once(
        lines, "pieces", F.split("line", re.escape(separator))
    )
    return tokenized_df.selectExpr(
        *map(quoted, lines.columns),
        *[
            f"get(pieces, {position}) AS {quoted(name)}"
            for position, name in enumerate(layout.fields)
        ],
        f"size(pieces) < {len(layout.fields)} AS short",
    )


def diagnose_lines(lines: DataFrame, layout: Layout, separator: str) -> DataFrame:
    """Add ``problem`` (short, invalid or null) and ``bad_column``, the first failing field of an invalid line."""
    checked_df = split_fields(lines, layout, separator).selectExpr(
        *map(quoted, lines.columns),
        "short",
        f"if(short, NULL, get({layout.failures}, 0).name) AS bad_column",
    )
    problem = F.expr(
        "CASE WHEN short THEN 'short' WHEN bad_column IS NOT NULL THEN 'invalid' END"
    )
    return checked_df.withColumn("problem", problem).drop("short")


def parse_lines(
    lines: DataFrame, layout: Layout, separator: str, exact_cols: Sequence[str] = ()
) -> ParseResult:
    """Parse valid lines into typed rows and add rejection reasons to the rest. Both keep their lineage columns."""
    is_valid = F.col("line").rlike(layout.line_pattern(separator))
    return parse_validated_lines(
        lines.filter(is_valid), lines.filter(~is_valid), layout, separator, exact_cols
    )


def parse_validated_lines(
    valid_df: DataFrame,
    invalid_df: DataFrame,
    layout: Layout,
    separator: str,
    exact_cols: Sequence[str] = (),
) -> ParseResult:
    """Like ``parse_lines``, but for lines already separated into valid and invalid DataFrames."""
    lineage_cols = [name for name in valid_df.columns if name != "line"]
    return ParseResult(
        rows=layout.typed(
            split_fields(valid_df, layout, separator),
            [*lineage_cols, *layout.columns],
            exact_cols,
        ),
        rejected=diagnose_lines(invalid_df, layout, separator),
    )


def _explode_with_line_numbers(files: DataFrame, lines_expr: str) -> DataFrame:
    lineage_cols = [quoted(name) for name in files.columns if name != "content"]
    exploded_df = files.selectExpr(
        *lineage_cols, f"posexplode({lines_expr}) AS (position, line)"
    ).filter("position > 0")
    return exploded_df.selectExpr(
        *lineage_cols, "CAST(position + 1 AS bigint) AS line_no", "line"
    )


def _row_number_in_split(split_hash: Column) -> Column:
    """Number the rows within a task, restarting at 1 whenever ``split_hash`` changes.

    Spark's text reader does not expose line numbers, and a window function would shuffle the text and is not
    supported in streaming. Only the split's hash is passed to Python.
    """

    def assign_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_key, row_count = None, 0
        for batch in batches:
            keys, row_numbers = batch.to_numpy(), []
            for group in np.split(keys, np.flatnonzero(keys[1:] != keys[:-1]) + 1):
                offset = row_count if group[0] == current_key else 0
                current_key = group[0]
                row_count = offset + len(group)
                row_numbers.append(np.arange(offset, row_count) + 1)
            yield pa.array(np.concatenate(row_numbers))

    return F.arrow_udf(assign_row_numbers, "long").asNondeterministic()(split_hash)


def _add_split_offsets(lines: DataFrame, text_df: DataFrame) -> DataFrame:
    """Offset each ``line_no`` by the number of lines in the file's preceding splits."""
    split_end = "_metadata.file_block_start + _metadata.file_block_length"
    non_final_df = text_df.filter(f"{split_end} < _metadata.file_size").selectExpr(
        "_metadata.file_path", f"{split_end} AS file_block_start"
    )
    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    line_counts = non_final_df.groupBy(non_final_df.columns).count()
    offsets = line_counts.select(
        F.struct(*non_final_df.columns).alias("split"), running_total.alias("before")
    )
    fallback_expr = "if(split.file_block_start = 0, 0, raise_error('a file was split in two ways; run the job again'))"
    line_no = F.expr(f"line_no + coalesce(before, {fallback_expr})")
    return (
        lines.join(offsets, "split", "left")
        .withColumn("line_no", line_no)
        .drop("before")
    )
