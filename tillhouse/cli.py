"""Run one job: ``python -m tillhouse JOB SOURCE OUTPUT [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from tillhouse.catalog import LOADS, REPORTS
from tillhouse.jobs.loading import STRICT_SETTING
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.feed_layouts import parse_feed_assignments
from tillhouse.sources.feeds import EXTRACTS_SETTING, PATH_SETTING

# Scheduled runs must specify their date, folders or files explicitly, even if the job has a default.
_REQUIRED_OPTIONS = {"run_date", "folder", "folders", "paths"}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    spark = (
        SparkSession.builder.appName(f"tillhouse {job.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if options.pop("strict"):
        spark.conf.set(STRICT_SETTING, "true")
    if extract_dates := options.pop("extracts"):
        spark.conf.set(EXTRACTS_SETTING, ",".join(map(str, extract_dates)))
    for feed, path in parse_feed_assignments(options.pop("feed")).items():
        spark.conf.set(PATH_SETTING.format(feed.name), path)

    if job in LOADS:
        job(spark, source, output, **options)
    else:
        result = job(spark, source, **options)
        # Append the date range so a report on selected extracts does not overwrite the full report.
        table_name = (
            f"{job.__name__}_{min(extract_dates)}_{max(extract_dates)}"
            if extract_dates
            else job.__name__
        )
        Warehouse(spark, output).replace(
            Table(f"reports/{table_name}", result.schema.toDDL()), result
        )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source", help="folder of the feeds or of the landing bucket"
    )
    common_parser.add_argument("output", help="folder under which tables are written")
    common_parser.add_argument(
        "--strict", action="store_true", help="fail a batch load on any invalid record"
    )
    common_parser.add_argument(
        "--extracts",
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="read only these extracts",
    )
    common_parser.add_argument(
        "--feed",
        action="append",
        default=[],
        metavar="FEED=PATH",
        help="where a feed's text files are; repeatable",
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*LOADS, *REPORTS):
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        _add_job_options(job_parser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of ``job``, using its type annotation."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat if option_type is date else option_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            required=name in _REQUIRED_OPTIONS,
        )
