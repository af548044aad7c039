"""Tests for extract files in a plain bucket: input splits, custom paths and parity with the landing table."""

from collections import Counter
from pathlib import Path

import pytest

from tests.support.frames import row_counts
from tests.support.source import FIRST, SECOND, THIRD, export, raw_line, write
from tillhouse import cli, tables
from tillhouse.analytics.audits import feed_file_line_audit
from tillhouse.jobs.feed_files import deliver_and_load_feeds, load_feed_files
from tillhouse.jobs.feeds import import_order_dump
from tillhouse.plans.sales_facts import SALES_FEEDS, sales_detail_fact
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.feed_layouts import ALL_FEEDS, BRANCHES, LINES, TICKETS
from tillhouse.sources.feeds import PATH_SETTING, open_feeds
from tillhouse.sources.reexports import parse_line_files
from tillhouse.streaming.appends import load_new_line_files

NAME = f"pos/data_source_20200101/data_source_20200101_{LINES.name}_20200102_[1].txt"


def test_split_file_matches_landing_table_rows_and_rejects(
    spark, source, tmp_path, output, setting
):
    # Synthetic corrupted lines, following an empty header line.
    corrupted = [
        b"",
        b"   ",
        b"\xff",
        raw_line(LINES, stdetail_item_description="X").replace(b"X", b"\xe9"),
        b"short\r",
    ]
    lines = [
        line
        for seq in range(150)
        for line in (raw_line(LINES, stdetail_seq=str(seq)), corrupted[seq % 5])
    ]
    content = b"\r\n".join([b"", *lines, b""])
    bucket = str(tmp_path / "bucket")
    write(Path(bucket, NAME), content)
    source.land({"path": NAME, "content": content})
    setting("spark.sql.files.maxPartitionBytes", 900)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    from_table, from_folder = (
        parse_line_files(spark, location) for location in (source.path, bucket)
    )
    assert from_folder.rows.rdd.getNumPartitions() > 5
    for expected, actual in zip(from_table, from_folder):
        assert row_counts(actual.drop("file_id")) == row_counts(
            expected.drop("file_id")
        )
    audits = [
        row_counts(feed_file_line_audit(spark, location).drop("file_id"))
        for location in (source.path, bucket)
    ]
    assert audits[0] == audits[1] and audits[0].total() == 90

    feeds = open_feeds(spark, bucket)
    assert row_counts(feeds.valid(LINES)) == row_counts(from_table.rows, *LINES.columns)
    assert row_counts(feeds.rejected(LINES), "raw_line") == row_counts(
        from_table.rejected, "line"
    )
    assert row_counts(
        load_new_line_files(spark, bucket, output), "line_no"
    ) == row_counts(from_table.rows, "line_no")


def test_master_table_ignores_empty_export(spark, tmp_path):
    export(tmp_path, SECOND, BRANCHES.name)
    with pytest.raises(FileNotFoundError, match="data lines"):
        open_feeds(spark, str(tmp_path)).valid(BRANCHES)
    export(tmp_path, FIRST, BRANCHES.name, b"001|S1|Old|1")
    assert row_counts(
        open_feeds(spark, str(tmp_path)).valid(BRANCHES), "branch_name"
    ) == {("Old",): 1}


def test_sales_fact_loads_by_period_from_custom_globs(
    spark, source, tmp_path, output, setting
):
    options = []
    for feed in SALES_FEEDS:
        source.add(feed, {})
        for path_template in (
            "2020_01_01_10/{}_20200315_0930.txt",
            "late/{}_20200131_0930.txt",
        ):
            write(
                tmp_path / "files" / path_template.format(feed.name),
                b"header\n" + raw_line(feed),
            )
        setting(PATH_SETTING.format(feed.name), "")
        options += ["--feed", f"{feed.name}=*/{feed.name}_2*.txt"]
    expected = row_counts(
        sales_detail_fact(open_feeds(spark, source.path)),
        *tables.SALES_DETAIL_FACT.columns,
    )

    cli.main(["load-sales-periods", str(tmp_path / "files"), output, *options])
    loaded = row_counts(Warehouse(spark, output).read(tables.SALES_FACT_BY_PERIOD))
    assert loaded == Counter(
        (*row, extract_date) for row in expected for extract_date in (FIRST, THIRD)
    )


def test_every_feed_can_be_loaded_from_its_own_path(spark, tmp_path, output):
    for index, feed in enumerate(ALL_FEEDS):
        write(
            tmp_path / "in" / str(index) / "a b.dat",
            b"\n".join([b"header", raw_line(feed), b"short"]),
        )
    paths = [f"{feed.name}={index}" for index, feed in enumerate(ALL_FEEDS)]
    with pytest.raises(FileNotFoundError, match=TICKETS.name):
        load_feed_files(
            spark,
            str(tmp_path / "in"),
            output,
            paths=[*paths, f"{TICKETS.name}=*/*.txt"],
        )
    assert not Path(output).exists()

    counts = load_feed_files(spark, str(tmp_path / "in"), output, paths=paths)
    assert row_counts(counts, "feed", "loaded_rows", "rejected_rows") == {
        (feed.name, 1, 1): 1 for feed in ALL_FEEDS
    }
    quarantine = spark.read.parquet(
        f"{output}/quarantine/typed_feeds/{ALL_FEEDS[0].name}"
    )
    assert row_counts(quarantine, "path", "line_no") == {
        (str(tmp_path / "in/0/a b.dat"), 3): 1
    }


def test_files_with_same_target_name_are_both_delivered_and_counted(
    spark, source, output
):
    name = f"{TICKETS.name}_.txt"
    content = b"\n".join([b"h", raw_line(TICKETS), raw_line(TICKETS), b"  "])
    source.land(
        {"path": f"pos/a/data_source_20200101_{name}", "content": content},
        {"path": f"pos/b/data_source_20200111_{name}"},
        {"path": f"pos/data_source_20200111_{name.upper()}", "content": content},
        {"path": "pos/notes.txt", "content": content},
        {"path": f"kpi/data_source_20200101_{name}", "content": content},
    )
    assert set(row_counts(deliver_and_load_feeds(spark, source.path, output))) == {
        (1, name, TICKETS.name, 2, 1, 1),
        (2, name, TICKETS.name, 0, 0, 0),
        (3, name.upper(), None, 0, 0, 0),
        (4, "", None, 0, 0, 0),
    }
    assert [
        Path(output, "delivered/feeds", file_id, name).read_bytes() for file_id in "12"
    ] == [content, b""]
    with pytest.raises(FileNotFoundError):
        deliver_and_load_feeds(
            spark, source.path, output, names=[f"{LINES.name}={LINES.name}_*.txt"]
        )


def test_dump_import_loads_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    write(
        tmp_path / "dump.txt",
        b"{'order_id': 7, 'plu': \"it's\"}\n{'order_id': 'seven'}\n",
    )
    assert row_counts(
        import_order_dump(spark, str(tmp_path / "dump.txt"), output), "order_id", "plu"
    ) == {(7, "it's"): 1}
    assert row_counts(
        Warehouse(spark, output).read(tables.DUMP_QUARANTINE), "bad_column"
    ) == {("order_id",): 1}
