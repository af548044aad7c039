"""Reference implementations of each exact result in DuckDB SQL.

The ``sql`` folder next to each job contains one query per result. The queries favour clarity over speed,
read the raw tables by name, and share no code with the jobs; the tests compare their output with the jobs'.
"""

import re
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Macros referenced as $name in the SQL files.
_SQL_MACROS = {
    "padding": r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g'",
    "int": "'[+-]?[0-9]{1,18}'",
    "num": r"'[+-]?([0-9]{1,15}(\.[0-9]{0,10})?|\.[0-9]{1,10})'",
    "exact": "DECIMAL(25, 10)",
    "day": r"'\d{4}-\d\d-\d\d'",
    "clock": r"'([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}000'",
    "stamp": r"'\d{4}/\d\d/\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}000'",
    "first_day": "DATE '0001-01-01'",
    # Half-even rounding: ties following an even digit are shifted toward zero before rounding.
    "whole": "lambda x: round(x - if(abs(x) % 2 = 0.5, sign(x) * 0.1, 0))::BIGINT",
    "cents": "lambda x: round(x - if(abs(x) % 0.02 = 0.005, sign(x) * 0.001, 0), 2)",
}


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = Template(_SQL_FILES[cte_name].read_text(encoding="utf-8")).substitute(
            _SQL_MACROS
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        # OFFSET 0 blocks predicate pushdown, so downstream filters and their casts run after this CTE's validation.
        ctes[cte_name] = f"{cte_name} AS (\n{sql}OFFSET 0)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
