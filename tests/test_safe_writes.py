"""Test that failures, retries and extract filters never lose or duplicate rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.frames import row_counts, create_df
from tests.support.source import FIRST, SECOND
from tillhouse import storage
from tillhouse.jobs import feeds
from tillhouse.jobs.loading import PartialOverwriteError
from tillhouse.scratch import Workspace
from tillhouse.sinks.files import write_files
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.feed_layouts import HEADERS, ORDER_LINES, TICKETS
from tillhouse.sources.feeds import EXTRACTS_SETTING
from tillhouse.streaming.distinct import pass_on_new_tickets

DDL = "id bigint, kind string, part string"


@pytest.mark.parametrize(
    "write, read", [("replace", "read"), ("export", "read_export")]
)
@pytest.mark.parametrize(
    "partition_by", [(), ("kind", "part")], ids=["whole", "partitioned"]
)
def test_table_overwrite_is_atomic(spark, output, write, read, partition_by):
    warehouse = Warehouse(spark, output)
    table = Table("rows", DDL, partition_by)
    write = getattr(warehouse, write)
    read = getattr(warehouse, read)
    df = create_df(spark, DDL, [(1, "a", "x"), (2, "a", None), (3, "b", "x")])
    write(table, df)

    failing_df = df.repartition(2).withColumn(
        "id", F.expr("if(id = 3, raise_error('failed in a task'), id + 10)")
    )
    with pytest.raises(Exception, match="failed in a task"):
        write(table, failing_df)
    assert row_counts(read(table)) == row_counts(df)
    assert row_counts(write(table, df.filter("id = 1"))) == {(1, "a", "x"): 1}
    assert write(table, df.limit(0)).isEmpty()


@pytest.mark.parametrize("job", [feeds.export_order_records, feeds.quarantine_feeds])
def test_load_with_extract_filter_cannot_overwrite_other_periods(
    spark, source, output, setting, job
):
    source.add(HEADERS, {}, {"extract_date": SECOND}, {"st_tax": "bad"})
    source.add(
        ORDER_LINES,
        {},
        {"extract_date": SECOND},
        {"qty": "bad", "extract_date": SECOND},
    )
    loaded_df = job(spark, source.path, output)
    setting(EXTRACTS_SETTING, SECOND)
    with pytest.raises(PartialOverwriteError):
        job(spark, source.path, output)
    assert loaded_df.count() == 2


def test_stream_rejects_extract_filter(spark, source, output, setting):
    source.add(TICKETS, {}, {"order_id": "2", "extract_date": SECOND})
    setting(EXTRACTS_SETTING, FIRST)
    with pytest.raises(ValueError, match="stream"):
        pass_on_new_tickets(spark, source.path, output)
    setting(EXTRACTS_SETTING, "")
    assert pass_on_new_tickets(spark, source.path, output).count() == 2


def test_cleanup_removes_only_directories_created_by_current_run(spark, tmp_path):
    with Workspace(spark) as workspace:
        (file,) = workspace.store(spark.range(1).coalesce(1)).inputFiles()
    storage.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists() and not Path(file.removeprefix("file:")).exists()


def test_write_files_fails_fast_on_unreachable_destination(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(OSError, match="cannot be delivered"):
        write_files(
            create_df(spark, "name string, content binary", []),
            str(tmp_path / "file" / "folder"),
        )
