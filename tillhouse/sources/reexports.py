"""Feeds that the tills exported again, as pipe-delimited files in the landing bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.delimited import parse_lines
from tillhouse.sources.feed_layouts import LINES, Feed
from tillhouse.sources.landing import EXTRACTS_FOLDER, is_export_of, read_landed_lines
from tillhouse.sources.layout import ParseResult

SEPARATOR = "|"


def read_exported_lines(
    spark: SparkSession,
    location: str,
    feed: Feed,
    folders: Sequence[str] = (EXTRACTS_FOLDER,),
) -> DataFrame:
    """Read the data lines of the exports of ``feed`` in the given ``folders`` of the bucket."""
    return read_landed_lines(spark, location, folders, is_export_of(feed)).drop(
        "dropped_bytes"
    )


def parse_line_files(
    spark: SparkSession, location: str, folders: Sequence[str] = (EXTRACTS_FOLDER,)
) -> ParseResult:
    """Parse the receipt line files in ``folders`` into typed and rejected rows."""
    return parse_lines(
        read_exported_lines(spark, location, LINES, folders), LINES, SEPARATOR
    )
