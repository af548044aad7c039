"""Build a source folder row by row. All content is synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.functions import fields
from tillhouse.sources.feed_layouts import ALL_FEEDS, EXTRACT_DATE_COLUMN, Feed

FIRST = date(2020, 1, 1)
SECOND = date(2020, 1, 11)
THIRD = date(2020, 1, 21)

_LANDING_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "path": pa.string(),
        "landed_at": pa.timestamp("us"),
        "title": pa.string(),
        "date_text": pa.string(),
        "content": pa.binary(),
    }
)


def format_timestamp(day: int | date = 5, hour: int = 9) -> str:
    """Return a timestamp string in the POS format. An integer ``day`` is a day of January 2020."""
    return f"{date(2020, 1, day) if isinstance(day, int) else day:%Y/%m/%d} {hour:02}:15:30.250000000"


_DEFAULTS_BY_TYPE = {
    None: "",
    fields.INTEGER.pattern: "0",
    fields.NUMBER.pattern: "1",
    fields.TIMESTAMP.pattern: format_timestamp(),
    fields.DATE.pattern: "2020-01-05",
    fields.TIME.pattern: "09:15:30.000000000",
}
_DEFAULTS_BY_NAME = {
    "transaction_number": "R1",
    "branch_id": "001",
    "st_branch_id": "001",
    "cash_register_id": "01",
    "plu": "P1",
    "dtype": "IN",
    "type_trans": "SALE",
    "paid_types": "CASH",
}


def raw_row(feed: Feed, /, **overrides: object) -> dict:
    """Build a valid default row for ``feed`` and apply ``overrides``. Default join keys match across feeds."""
    row = {
        name: _DEFAULTS_BY_NAME.get(name, _DEFAULTS_BY_TYPE[field_type.pattern])
        for name, field_type in feed.fields.items()
    }
    if feed.growing:
        row[EXTRACT_DATE_COLUMN] = FIRST
    assert overrides.keys() <= row.keys()
    return row | overrides


def raw_line(feed: Feed, /, **overrides: str) -> bytes:
    """Encode a ``raw_row`` as a pipe-delimited line of an extract file."""
    row = raw_row(feed, **overrides)
    return "|".join(row[name] for name in feed.fields).encode()


def write(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def export(
    folder: Path,
    extract_date: date,
    feed_name: str,
    *lines: bytes,
    time: str = "093000",
) -> None:
    """Write an extract file using the POS file naming convention."""
    prefix = f"data_source_{extract_date:%Y%m%d}"
    write(
        folder / prefix / f"{prefix}_{feed_name}_20200301_{time}.txt",
        b"\r\n".join([b"the|header", *lines]),
    )


class Source:
    """A folder of initially empty Parquet tables. Each append writes a new file to simulate a delivery."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self._file_ids = 0
        for feed in ALL_FEEDS:
            self.add(feed)
        self.land()

    def add(self, feed: Feed, *rows: dict) -> None:
        columns = dict.fromkeys(feed.fields, pa.string()) | (
            {EXTRACT_DATE_COLUMN: pa.date32()} if feed.growing else {}
        )
        self._write(
            feed.name, [raw_row(feed, **row) for row in rows], pa.schema(columns)
        )

    def land(self, *files: dict) -> None:
        """Append files to the landing table, each given by its ``path`` and any other columns. IDs increment from 1."""
        rows = []
        for file in files:
            self._file_ids += 1
            rows.append(
                {
                    "file_id": self._file_ids,
                    "landed_at": datetime(2020, 1, 6),
                    "content": b"",
                }
                | file
            )
        self._write("landing_files", rows, _LANDING_SCHEMA)

    def _write(self, table_name: str, rows: list[dict], schema: pa.Schema) -> None:
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
