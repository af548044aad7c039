"""Record layouts: named, typed fields in file order. One declaration drives both validation and type conversion."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.fields import DECIMAL, UNUSED, FieldType
from tillhouse.functions.text import matches, quoted


class ParseResult(NamedTuple):
    """The typed rows of an input and the records that failed validation."""

    rows: DataFrame
    rejected: DataFrame


@dataclass(frozen=True, eq=False)
class Layout:
    """The schema of a record. ``derived`` maps additional typed columns to SQL expressions over the raw fields."""

    name: str
    fields: Mapping[str, FieldType]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The default output columns: all fields not marked ``UNUSED``."""
        return [
            name for name, field_type in self.fields.items() if field_type is not UNUSED
        ]

    @property
    def _patterns(self) -> dict[str, str]:
        return {
            name: field_type.pattern
            for name, field_type in self.fields.items()
            if field_type.pattern
        }

    @property
    def is_valid(self) -> str:
        """A SQL predicate that validates every field with a pattern, using one regex match per raw row."""
        if not self._patterns:
            return "true"
        concat_args = ", '|', ".join(map(quoted, self._patterns))
        return matches(
            f"concat({concat_args})",
            r"\|".join(f"(?:{pattern})" for pattern in self._patterns.values()),
        )

    @property
    def failures(self) -> str:
        """SQL for the invalid fields of a raw row, as an array of (name, value) structs in file order."""
        checks = [
            f"if({matches(quoted(name), pattern)}, NULL, struct('{name}' AS name, {quoted(name)} AS value))"
            for name, pattern in self._patterns.items()
        ]
        return f"array_compact(CAST(array({', '.join(checks)}) AS array<struct<name string, value string>>))"

    def line_pattern(self, separator: str) -> str:
        """Return a regex matching the start of a valid, unsplit line. Extra trailing fields are allowed."""
        separator = re.escape(separator)
        field_patterns = [
            field_type.pattern or f"[^{separator}]*+"
            for field_type in self.fields.values()
        ]
        return (
            r"\A"
            + separator.join(f"(?:{pattern})" for pattern in field_patterns)
            + rf"(?:{separator}|\z)"
        )

    def value(self, name: str) -> str:
        """Return SQL for a column's typed value. Columns not in the layout pass through unchanged."""
        if name in self.fields:
            return self.fields[name].convert(quoted(name))
        return self.derived.get(name, quoted(name))

    def sources(self, columns: Sequence[str]) -> list[str]:
        """Return the raw fields that the typed ``columns`` are computed from."""
        tokens = {
            token
            for name in columns
            for token in re.findall(r"\w+", self.derived.get(name, name))
        }
        return [name for name in self.fields if name in tokens]

    def typed(
        self,
        valid_df: DataFrame,
        columns: Sequence[str] = (),
        exact: Sequence[str] = (),
    ) -> DataFrame:
        """Convert valid raw rows to typed ``columns``, followed by the fields in ``exact`` as decimals."""
        exprs = {name: self.value(name) for name in columns or self.columns}
        exprs |= {name: DECIMAL.convert(quoted(name)) for name in exact}
        return valid_df.selectExpr(
            *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
        )
