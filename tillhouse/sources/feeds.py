"""Feed readers for Parquet tables and pipe-delimited POS extract files."""

import copy
import threading
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.fields import DECIMAL
from tillhouse.functions.text import is_non_empty, quoted
from tillhouse.operators import skew
from tillhouse.operators.duplicates import max_row_per_key
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.operators.schema import union_by_name
from tillhouse.scratch import Workspace, materialize
from tillhouse.session import (
    apply_defaults,
    run_concurrently,
    ensure_min_shuffle_partitions,
)
from tillhouse.sources.arrivals import stream_parquet, create_stream_reader
from tillhouse.sources.delimited import read_text, split_fields, extract_text_data_lines
from tillhouse.sources.feed_layouts import EXTRACT_DATE_COLUMN, RECEIPT_KEY, Feed
from tillhouse.sources.landing import EXTRACTS_FOLDER

EXTRACTS_SETTING = "spark.tillhouse.extracts"
PATH_SETTING = "spark.tillhouse.path.{}"

# Input bytes of the largest feed per shuffle partition, sized to give about 16 MB per partition in fact joins.
PARQUET_BYTES_PER_PARTITION = 2 * 2**20
TEXT_BYTES_PER_PARTITION = 20 * 2**20

# Extra columns of a materialized feed: the raw fields of an invalid row, and the source text of an exact decimal.
_INVALID, _WRITTEN = "_invalid", "_written_{}"

# Takes an incremental feed and its typed rows, and reassigns the rows to the extracts they should be counted in.
Regroup = Callable[[Feed, DataFrame], DataFrame]


class Feeds(ABC):
    """Base reader for the feeds under one location, optionally filtered to the start dates in ``extracts``.

    With ``streaming``, incremental (``growing``) feeds are read as file streams; master feeds remain static tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        extracts: Sequence[date] | None = None,
        streaming: bool = False,
    ):
        if streaming and extracts is not None:
            raise ValueError(
                "a stream reads each file once, so choosing extracts would lose the others for good"
            )
        apply_defaults(spark)
        self.spark = spark
        self.location = location
        self.extracts = extracts
        self.streaming = streaming
        self._within: list[str] = []
        self._regroup: Regroup | None = None
        self._numbered_only = False
        self._probed: dict[str, Row | None] = {}
        self._opened: dict[Feed, DataFrame] = {}
        self._opening = threading.Lock()
        self._stored: dict[Feed, DataFrame] = {}
        self._screened: dict[Feed, tuple[DataFrame, KeyFilter]] = {}

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return all source rows with fields as strings, plus the extract date for an incremental feed."""

    @abstractmethod
    def _rejected(self, feed: Feed) -> DataFrame:
        """Return the invalid rows of one feed."""

    @abstractmethod
    def _amounts(self, feed: Feed) -> DataFrame:
        """Return ``extract_date`` and ``amount``, a size measure whose sum grows with each delivery to the extract."""

    def valid(self, feed: Feed, *columns: str, exact: Sequence[str] = ()) -> DataFrame:
        """Return the typed ``columns`` of rows whose fields all parse, including duplicates and old versions."""
        typed_df = self._typed(feed, self._columns(feed, columns), exact)
        return (
            self._regroup(feed, typed_df)
            if self._regroup and feed.growing
            else typed_df
        )

    def current(
        self, feed: Feed, *columns: str, exact: Sequence[str] = ()
    ) -> DataFrame:
        """Return the typed ``columns`` of the latest valid version of each record."""
        columns = self._columns(feed, columns)
        return feed.typed(
            get_current_versions(
                self.raw(feed), feed, [*columns, *exact], self._within
            ),
            columns,
            exact,
        )

    def rejected(self, *feeds: Feed) -> DataFrame:
        """Return the invalid rows of ``feeds``, each with the first field that fails validation."""
        return union_by_name(self._rejected(feed) for feed in feeds)

    def inventory(self, *feeds: Feed) -> dict[date, dict[str, int]]:
        """Return the size of each incremental feed present per extract (three a month), in date order."""
        sizes_df = union_by_name(
            self._amounts(feed).withColumn("feed", F.lit(feed.name))
            for feed in set(feeds)
            if feed.growing
        )
        sizes_by_extract = defaultdict(dict)
        for extract_date, name, size in (
            sizes_df.groupBy(EXTRACT_DATE_COLUMN, "feed").sum("amount").collect()
        ):
            if extract_date is None:
                raise ValueError(f"some rows of {name} belong to no extract")
            sizes_by_extract[extract_date][name] = size
        return dict(sorted(sizes_by_extract.items()))

    def stored(
        self, workspace: Workspace, *feeds: Feed, exact: Sequence[str] = ()
    ) -> Self:
        """Return a reader backed by materialized tables, for jobs that reread ``feeds``. Also probes ``feeds``.

        Each incremental feed is validated, typed and written to ``workspace`` in one scan. That table serves both
        valid and rejected rows. Unused fields, and decimals not in ``exact``, are still read from the source.
        """

        def materialize_feed(feed: Feed) -> DataFrame:
            extra_columns = {
                _WRITTEN.format(name): F.col(name)
                for name in exact
                if name in feed.fields
            }
            extra_columns[_INVALID] = F.when(
                ~F.expr(feed.is_valid), F.array(*feed.fields)
            )
            columns = [
                *feed.columns,
                *feed.derived,
                EXTRACT_DATE_COLUMN,
                *extra_columns,
            ]
            return workspace.store(
                feed.typed(self.raw(feed).withColumns(extra_columns), columns)
            )

        incremental_feeds = [feed for feed in feeds if feed.growing]
        _, *tables = run_concurrently(
            self.spark,
            partial(self.probe, *feeds),
            *[partial(materialize_feed, feed) for feed in incremental_feeds],
        )
        reader = copy.copy(self)
        reader._stored = dict(zip(incremental_feeds, tables))
        return reader

    def screened(self, workspace: Workspace, *feeds: Feed) -> Self:
        """Return a reader that validates the rows of ``feeds`` once instead of on every read.

        Unlike ``stored``, this writes only invalid rows to ``workspace``. Extract files are always validated once.
        """
        return self

    def per_extract(self, regroup: Regroup | None = None) -> Self:
        """Return a reader that processes extracts independently: rows keep their extract date as part of ``key``."""
        reader = copy.copy(self)
        reader._within, reader._regroup = [EXTRACT_DATE_COLUMN], regroup
        return reader

    def key(self, *columns: str) -> list[str]:
        """Return the join key for two incremental feeds: ``columns``, plus the extract date in per-extract mode."""
        return [*columns, *self._within]

    def joinable_to(self, feed: Feed, *other_feeds: Feed) -> Self:
        """Return a reader for joining ``other_feeds`` to the receipts of ``feed``. Also probes all of them.

        The empty receipt number is a heavily skewed join key. Unless ``feed`` also contains it, those rows
        cannot match, so they are filtered out before being shuffled or joined with each other.
        """
        self.probe(feed, *other_feeds)
        reader = copy.copy(self)
        reader._numbered_only = not self._found(feed, "has_blank")
        return reader

    def skewed(self, *feeds: Feed) -> bool:
        """Return whether any of ``feeds`` may have a join key with too many rows for one task."""
        self.probe(*feeds)
        return any(
            self._found(feed, "hot_if_numbered" if self._drops_blanks(feed) else "hot")
            for feed in feeds
        )

    def probe(self, *feeds: Feed) -> None:
        """Detect hot keys and empty receipt numbers in one scan of the key columns of feeds not yet probed."""
        unprobed_feeds = {
            feed for feed in feeds if feed.growing and feed.name not in self._probed
        }
        if not unprobed_feeds:
            return
        grouped_keys = union_by_name(map(self._key_sample, unprobed_feeds)).groupBy(
            "feed", "key"
        )
        threshold = skew.get_sample_threshold(self.spark)
        key_stats = grouped_keys.agg(
            F.expr("any(blank) AS has_blank"),
            F.expr(f"count_if(sampled) > {threshold} AS hot"),
            F.expr(f"count_if(sampled AND NOT blank) > {threshold} AS hot_if_numbered"),
        )
        key_stats = (
            key_stats.groupBy("feed")
            .agg(*[F.max(name).alias(name) for name in key_stats.columns[2:]])
            .collect()
        )
        self._probed.update(
            {feed.name: None for feed in unprobed_feeds}
            | {row.feed: row for row in key_stats}
        )

    def _once(self, feed: Feed, read: Callable[[], DataFrame]) -> DataFrame:
        """Memoize the read of ``feed`` so that the probe, the query and the quarantine all see the same files."""
        with self._opening:
            if feed not in self._opened:
                self._opened[feed] = read()
            return self._opened[feed]

    def _found(self, feed: Feed, flag: str) -> bool:
        key_stats = self._probed.get(feed.name)
        return bool(key_stats and key_stats[flag])

    def _key_sample(self, feed: Feed) -> DataFrame:
        is_blank = (
            f"{feed.value(RECEIPT_KEY)} = ''" if RECEIPT_KEY in feed.fields else "false"
        )
        key_hashes = ", ".join(
            f"xxhash64({', '.join(map(feed.value, key))})" for key in feed.join_keys
        )
        flagged_df = self.raw(feed).withColumns(
            {"sampled": skew.is_sampled(self.spark), "blank": F.expr(is_blank)}
        )
        return flagged_df.filter("sampled OR blank").selectExpr(
            f"'{feed.name}' AS feed",
            "sampled",
            "blank",
            f"explode(if(sampled, array({key_hashes}), array(0L))) AS key",
        )

    def _columns(self, feed: Feed, columns: Sequence[str]) -> list[str]:
        return [*(columns or feed.columns), *(self._within if feed.growing else [])]

    def _drops_blanks(self, feed: Feed) -> bool:
        return self._numbered_only and feed.optional_receipt

    def _typed(
        self, feed: Feed, columns: Sequence[str], exact: Sequence[str]
    ) -> DataFrame:
        stored_df = self._stored.get(feed)
        raw_text_columns = {name: _WRITTEN.format(name) for name in exact}
        if stored_df is None or not {*columns, *raw_text_columns.values()} <= set(
            stored_df.columns
        ):
            return feed.typed(self._relevant(feed), columns, exact)
        valid_df = stored_df.filter(F.col(_INVALID).isNull())
        valid_df = (
            valid_df.filter(is_non_empty(RECEIPT_KEY))
            if self._drops_blanks(feed)
            else valid_df
        )
        exprs = {name: quoted(name) for name in columns} | {
            name: DECIMAL.convert(raw_text_columns[name]) for name in exact
        }
        return valid_df.selectExpr(
            *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
        )

    def _accepted(self, feed: Feed) -> DataFrame:
        """Return the raw rows whose fields all parse."""
        return self.raw(feed).filter(feed.is_valid)

    def _relevant(self, feed: Feed) -> DataFrame:
        valid_df = self._accepted(feed)
        return (
            valid_df.filter(f"{feed.value(RECEIPT_KEY)} <> ''")
            if self._drops_blanks(feed)
            else valid_df
        )


class FeedTables(Feeds):
    """Reader for feeds stored as Parquet tables named ``<feed>.parquet``, with one string column per field."""

    def raw(self, feed: Feed) -> DataFrame:
        path = storage.join(self.location, f"{feed.name}.parquet")
        if self.streaming and feed.growing:
            return stream_parquet(self.spark, path, feed.raw_schema)
        raw_df = self._once(feed, lambda: self._table(feed, path))
        if feed.growing and self.extracts is not None:
            return raw_df.filter(F.col(EXTRACT_DATE_COLUMN).isin(list(self.extracts)))
        return raw_df

    def screened(self, workspace: Workspace, *feeds: Feed) -> Self:
        """Store invalid rows and a bitmap of their positions in one scan. Later scans validate only flagged rows."""
        pending_feeds = [
            feed for feed in feeds if feed.growing and feed not in self._screened
        ]
        if not pending_feeds:
            return self

        def get_invalid_rows(feed: Feed) -> DataFrame:
            df = self._placed(feed).filter(f"NOT {feed.is_valid}")
            return df.select(
                F.lit(feed.name).alias("feed"),
                F.array(*feed.fields).alias(_INVALID),
                EXTRACT_DATE_COLUMN,
                "_place",
            )

        invalid_df = workspace.store(
            union_by_name(map(get_invalid_rows, pending_feeds)).hint("rebalance")
        )
        position_filter = KeyFilter(invalid_df, ["_place"], workspace)
        results_by_feed = {
            feed: (invalid_df.filter(F.col("feed") == feed.name), position_filter)
            for feed in pending_feeds
        }
        reader = copy.copy(self)
        reader._screened = self._screened | results_by_feed
        return reader

    def _placed(self, feed: Feed) -> DataFrame:
        """Return raw rows with a hash of their position. A hash collision only causes extra validation."""
        return self.raw(feed).withColumn(
            "_place", F.xxhash64("_metadata.file_size", "_metadata.row_index")
        )

    def _accepted(self, feed: Feed) -> DataFrame:
        if feed not in self._screened:
            return super()._accepted(feed)
        _, position_filter = self._screened[feed]
        return position_filter.checked(self._placed(feed), feed.is_valid).drop("_place")

    def _table(self, feed: Feed, path: str) -> DataFrame:
        ensure_min_shuffle_partitions(
            self.spark, storage.size(self.spark, path) // PARQUET_BYTES_PER_PARTITION
        )
        return self.spark.read.schema(feed.raw_schema).parquet(path)

    def _rejected(self, feed: Feed) -> DataFrame:
        fields_sql = ", ".join(f"coalesce({quoted(name)}, '')" for name in feed.fields)
        return _describe_failures(
            self._invalid(feed), feed, feed.failures, f"concat_ws('|', {fields_sql})"
        )

    def _invalid(self, feed: Feed) -> DataFrame:
        stored_df = (
            self._screened[feed][0]
            if feed in self._screened
            else self._stored.get(feed)
        )
        if stored_df is None:
            return self.raw(feed).filter(f"NOT {feed.is_valid}")
        field_exprs = [
            f"{_INVALID}[{position}] AS {quoted(name)}"
            for position, name in enumerate(feed.fields)
        ]
        return stored_df.filter(F.col(_INVALID).isNotNull()).selectExpr(
            *field_exprs, EXTRACT_DATE_COLUMN
        )

    def _amounts(self, feed: Feed) -> DataFrame:
        return self.raw(feed).selectExpr(EXTRACT_DATE_COLUMN, "1L AS amount")


class ExtractFiles(Feeds):
    """Reader for exported files: ``data_source_<yyyyMMdd>/data_source_<yyyyMMdd>_<feed>_<export time>.txt``.

    If the POS exports a feed under another name, set ``spark.tillhouse.exportName.<feed>``. For other directory
    layouts, set ``spark.tillhouse.path.<feed>`` to a path or glob, absolute or relative to the location. Those
    files are assigned to the extract covering the date in the folder name, falling back to the file name.

    An incremental feed is the union of its files in the selected extracts. It needs at least one file, but not one
    in every extract. A master feed is read from the last file, in path order, that has data lines.

    In batch mode, each file is read, split and validated once into a scratch table. The probe, the query and the
    quarantine then read only the columns they need from it.
    """

    def raw(self, feed: Feed) -> DataFrame:
        return self._lines(feed).filter("NOT short").drop("line", "short")

    def _accepted(self, feed: Feed) -> DataFrame:
        return self._lines(feed).filter("line IS NULL").drop("line", "short")

    def _rejected(self, feed: Feed) -> DataFrame:
        """Return the invalid rows. A line with too few fields is reported at its first missing field."""
        fields_sql = ", ".join(
            f"struct('{name}' AS name, {quoted(name)} AS value)" for name in feed.fields
        )
        missing_sql = f"filter(array({fields_sql}), field -> field.value IS NULL)"
        invalid_df = self._lines(feed).filter("line IS NOT NULL")
        return _describe_failures(
            invalid_df, feed, f"if(short, {missing_sql}, {feed.failures})", "line"
        )

    def _amounts(self, feed: Feed) -> DataFrame:
        files_df = self._in_extracts(
            self.spark.read.format("binaryFile").load(self._existing_pattern(feed)),
            feed,
        )
        return files_df.select(
            self._extract_of_file(feed), F.col("length").alias("amount")
        )

    def _lines(self, feed: Feed) -> DataFrame:
        """Return each data line's raw fields, a ``short`` flag for missing fields, and the ``line`` if invalid."""
        if self.streaming and feed.growing:
            return self._split(
                read_text(create_stream_reader(self.spark), self._pattern(feed)), feed
            )
        return self._once(
            feed, lambda: materialize(self._split(self._text(feed), feed))
        )

    def _split(self, text_df: DataFrame, feed: Feed) -> DataFrame:
        metadata_columns = [self._extract_of_file(feed)] if feed.growing else []
        lines_df = extract_text_data_lines(
            self._in_extracts(text_df, feed), *metadata_columns
        ).drop("dropped_bytes")
        line_if_invalid = F.expr(f"if(short OR NOT {feed.is_valid}, line, NULL)")
        return split_fields(lines_df, feed, "|").withColumn("line", line_if_invalid)

    def _text(self, feed: Feed) -> DataFrame:
        pattern = self._existing_pattern(feed)
        if feed.growing:
            ensure_min_shuffle_partitions(
                self.spark,
                storage.size(self.spark, pattern) // TEXT_BYTES_PER_PARTITION,
            )
            return read_text(self.spark.read, pattern)
        for path in reversed(storage.list_files(self.spark, pattern)):
            text_df = read_text(self.spark.read, storage.literal_pattern(path))
            if not extract_text_data_lines(text_df).isEmpty():
                return text_df
        raise FileNotFoundError(f"no file with data lines matches {pattern}")

    def _in_extracts(self, files_df: DataFrame, feed: Feed) -> DataFrame:
        if feed.growing and self.extracts is not None:
            return files_df.filter(
                self._extract_of_file(feed).isin(list(self.extracts))
            )
        return files_df

    def _extract_of_file(self, feed: Feed) -> Column:
        def parse_date(path_segment: Column) -> Column:
            date_text = F.regexp_extract(
                path_segment, "(?<![0-9])[0-9]{4}([_-]?)[0-9]{2}\\1[0-9]{2}(?![0-9])", 0
            )
            return F.try_to_date(F.translate(date_text, "_-", ""), "yyyyMMdd")

        folder_name, file_name = (
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(index))
            for index in (-2, -1)
        )
        if not self._own_path(feed):
            return parse_date(folder_name).alias(EXTRACT_DATE_COLUMN)
        file_date = F.coalesce(parse_date(folder_name), parse_date(file_name))
        period_index = F.least(
            F.floor((F.dayofmonth(file_date) - 1) / 10), F.lit(2)
        ).cast("int")
        return F.date_add(F.trunc(file_date, "month"), 10 * period_index).alias(
            EXTRACT_DATE_COLUMN
        )

    def _own_path(self, feed: Feed) -> str:
        return self.spark.conf.get(PATH_SETTING.format(feed.name), "")

    def _pattern(self, feed: Feed) -> str:
        if custom_path := self._own_path(feed):
            return storage.resolve(self.location, custom_path)
        extracts_path = storage.join(self.location, EXTRACTS_FOLDER)
        date_glob = "[0-9]" * 8
        export_name = self.spark.conf.get(
            f"spark.tillhouse.exportName.{feed.name}", feed.name
        )
        return storage.join(
            (
                extracts_path
                if storage.exists(self.spark, extracts_path)
                else self.location
            ),
            f"data_source_{date_glob}",
            f"data_source_{date_glob}_{export_name}_{date_glob}_*.txt",
        )

    def _existing_pattern(self, feed: Feed) -> str:
        if not storage.matches_any(self.spark, pattern := self._pattern(feed)):
            raise FileNotFoundError(pattern)
        return pattern


def open_feeds(
    spark: SparkSession,
    location: str,
    extracts: Sequence[date] | None = None,
    *,
    streaming: bool = False,
) -> Feeds:
    """Return a reader for the Parquet tables in ``location``, or else the extract folders there or under ``pos``."""
    if extracts is None and (configured_dates := spark.conf.get(EXTRACTS_SETTING, "")):
        extracts = [
            date.fromisoformat(start_date.strip())
            for start_date in configured_dates.split(",")
        ]
    reader_cls = (
        FeedTables
        if storage.matches_any(spark, storage.join(location, "*.parquet"))
        else ExtractFiles
    )
    return reader_cls(spark, location, extracts, streaming)


def get_current_versions(
    raw_df: DataFrame,
    feed: Feed,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid raw rows with a receipt number to the latest per key; ties go to the greatest raw fields.

    Fields are compared in file order, so those after the last one needed for ``columns`` cannot affect the
    result and are excluded from the shuffle. Each ``partition_by`` group is deduplicated separately.
    """
    if not feed.version_key:
        raise ValueError(f"{feed.name} has no versions")
    field_names = list(feed.fields)
    last_index = max(
        field_names.index(name) for name in feed.sources([*feed.version_key, *columns])
    )
    key_columns = {
        f"key_{name}": F.expr(feed.value(name))
        for name in feed.version_key
        if name != RECEIPT_KEY
    }
    candidates_df = raw_df.filter(feed.is_valid).filter(is_non_empty(RECEIPT_KEY))
    candidates_df = candidates_df.withColumns(
        {**key_columns, feed.latest_by: F.expr(feed.value(feed.latest_by))}
    )
    order_by = [
        name
        for name in (feed.latest_by, *field_names[: last_index + 1])
        if name not in (RECEIPT_KEY, *partition_by)
    ]
    return max_row_per_key(
        candidates_df, [RECEIPT_KEY, *key_columns, *partition_by], order_by
    ).drop(*key_columns)


def _describe_failures(
    invalid_df: DataFrame, feed: Feed, failures_sql: str, raw_line_sql: str
) -> DataFrame:
    extract_date_sql = (
        EXTRACT_DATE_COLUMN
        if feed.growing
        else f"CAST(NULL AS date) AS {EXTRACT_DATE_COLUMN}"
    )
    return invalid_df.selectExpr(
        f"{failures_sql} AS failures", f"{raw_line_sql} AS raw_line", extract_date_sql
    ).selectExpr(
        f"'{feed.name}' AS feed",
        "get(failures, 0).name AS bad_column",
        "get(failures, 0).value AS bad_value",
        "CAST(size(failures) AS bigint) AS bad_fields",
        "raw_line",
        EXTRACT_DATE_COLUMN,
    )
