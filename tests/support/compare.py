"""Compare a job's result with its SQL definition, ignoring row order but counting duplicates."""

from pathlib import Path

import duckdb
import pyarrow as pa

from tillhouse.sources.feed_layouts import GROWING_FEEDS


def connect(
    source: str | Path, extract_filter: str = "true"
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every Parquet table under ``source``.

    ``extract_filter`` is a SQL predicate applied to the incremental feeds (``GROWING_FEEDS``).
    """
    connection = duckdb.connect()
    for table in Path(source).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        condition = (
            extract_filter
            if table.stem in {feed.name for feed in GROWING_FEEDS}
            else "true"
        )
        connection.sql(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}') WHERE {condition}"
        )
    return connection


def assert_same_rows(
    connection: duckdb.DuckDBPyConnection, result: pa.Table, statement: str
) -> None:
    """Assert that ``result`` contains the same rows as ``statement`` returns.

    Columns are matched by name and must agree in type. Doubles and decimals are compared to 13 significant digits.
    """
    connection.register("result", result)
    connection.sql(f"CREATE OR REPLACE TEMPORARY TABLE expected AS {statement}")
    expected_types = _column_types(connection, "expected")
    assert _column_types(connection, "result") == expected_types

    select_list = ", ".join(
        (
            f"""printf('%.12e', "{name}"::VARCHAR::DOUBLE + 0)"""
            if dtype == "DOUBLE"
            else f'"{name}"'
        )
        for name, dtype in expected_types.items()
    )
    missing, unexpected = (
        connection.sql(
            f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right} ORDER BY ALL"
        ).fetchall()
        for left, right in (("expected", "result"), ("result", "expected"))
    )
    assert (
        not missing and not unexpected
    ), f"{len(missing)} rows missing, such as {missing[:2]}; {len(unexpected)} too many, such as {unexpected[:2]}"


def _column_types(connection: duckdb.DuckDBPyConnection, table: str) -> dict[str, str]:
    schema = connection.sql(f"DESCRIBE {table}").fetchall()
    return {
        name: "DOUBLE" if dtype.startswith("DECIMAL") else dtype
        for name, dtype, *_ in schema
    }
