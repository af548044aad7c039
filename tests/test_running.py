"""Test the CLI, Spark session configuration and checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.frames import row_counts
from tests.support.source import SECOND
from tillhouse import cli, storage
from tillhouse.analytics.sales import daily_branch_sales
from tillhouse.jobs.finance import load_budget
from tillhouse.plans.sales_facts import sales_detail_fact
from tillhouse.scratch import materialize, get_checkpoint_dir
from tillhouse.session import apply_defaults
from tillhouse.sinks.warehouse import UnmanagedFolderError
from tillhouse.sources.feed_layouts import HEADERS, LINES
from tillhouse.sources.feeds import EXTRACTS_SETTING, open_feeds
from tillhouse.sources.reports import TENDERS


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_cli_loads_only_selected_extracts(spark, source, output, setting):
    setting(EXTRACTS_SETTING, "")
    source.add(HEADERS, {}, {"transaction_number": "R2", "extract_date": SECOND})
    cli.main(
        [
            "load-transaction-fact",
            source.path,
            output,
            "--extracts",
            "2020-01-11",
            "2020-01-21",
        ]
    )
    assert row_counts(
        spark.read.parquet(f"{output}/transaction_fact"), "transaction_number"
    ) == {("R2",): 1}


def test_cli_applies_report_options_and_writes_output(spark, source, output):
    source.add(HEADERS, {})
    source.add(LINES, {}, {"stdetail_seq": "1", "plu": "P2", "stdetail_net_price": "2"})
    cli.main(["top-items-per-branch", source.path, output, "--top", "1"])
    assert row_counts(
        spark.read.parquet(f"{output}/reports/top_items_per_branch"), "plu"
    ) == {("P2",): 1}


def test_file_delivery_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["deliver-files-of-day", "in", "out"])
    assert "--run-date" in capsys.readouterr().err


def test_defaults_do_not_override_deployment_config(spark, setting):
    setting("spark.sql.sources.fileCompressionFactor", 3)
    apply_defaults(spark)
    assert spark.conf.get("spark.sql.sources.fileCompressionFactor") == "3"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )


def test_local_session_creates_checkpoint_dir_when_unset():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session)
        and Path(dirs[-1]).is_dir()
    )


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.make_temporary_folder(spark, str(tmp_path))


def test_load_does_not_overwrite_unmanaged_directory(spark, source, output):
    unmanaged_file = Path(output, "budget", "plan.csv")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("precious")
    with pytest.raises(UnmanagedFolderError):
        load_budget(spark, source.path, output)
    assert unmanaged_file.read_text() == "precious"


def test_sales_fact_shuffles_receipt_lines_once(spark, source, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(sales_detail_fact(open_feeds(spark, source.path)), capsys)
    assert len(re.findall(r"Exchange\nInput .*stdetail_item_description", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, source, capsys):
    (schema,) = re.findall(
        "ReadSchema: .*st_net_price.*",
        get_query_plan(daily_branch_sales(spark, source.path), capsys),
    )
    assert "st_micros_transaction_number" not in schema
    assert "StringStartsWith(path,tenders/)" in get_query_plan(
        TENDERS.read(spark, source.path).rows, capsys
    )
    single_extract_df = open_feeds(spark, source.path, [SECOND]).valid(LINES)
    assert "EqualTo(extract_date,2020-01-11)" in get_query_plan(
        single_extract_df, capsys
    )
