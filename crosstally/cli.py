"""Load, reconcile and compare two publishers' emission figures."""

import argparse
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Row

from crosstally import codes
from crosstally.catalog import JOBS, get_job_summary
from crosstally.loads.single import load_response, load_export
from crosstally.quality.column_tests import ColumnTestFailure
from crosstally.session import build_session
from crosstally.storage.warehouse import DEFAULT_BUCKETS, Warehouse
from crosstally.streaming.deliveries import watch_bucket
from crosstally.workspace import Workspace

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a delivery was rejected or a column test failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crosstally").setLevel(logging.INFO)
    try:
        return options.command(options)
    except ColumnTestFailure as exc:
        logger.error("Column tests failed: %s", exc)
        return 1


def _list_jobs(_: argparse.Namespace) -> int:
    for name in JOBS:
        print(f"{name:36}{get_job_summary(name)}")
    return 0


def _run(options: argparse.Namespace) -> int:
    workspace = _create_workspace(options)
    result = JOBS[options.job](
        workspace.spark, workspace.data_dir, workspace.warehouse, **dict(options.set)
    )
    if options.output:
        result.write.mode("errorifexists").parquet(options.output)
    else:
        result.show(truncate=False)
    return 0


def _load_answer(options: argparse.Namespace) -> int:
    return _report_outcome(
        load_response(
            _create_workspace(options),
            options.pages,
            options.start,
            options.end,
            options.regions,
        )
    )


def _load_export(options: argparse.Namespace) -> int:
    return _report_outcome(
        load_export(_create_workspace(options), options.bucket, options.file_name)
    )


def _watch_exports(options: argparse.Namespace) -> int:
    watch_bucket(_create_workspace(options), options.bucket, options.every)
    return 0


def _report_outcome(outcome: Row) -> int:
    print(json.dumps(outcome.asDict(), default=str))
    return 0 if outcome.status in (codes.LOADED, codes.EMPTY) else 1


def _create_workspace(options: argparse.Namespace) -> Workspace:
    spark = build_session(options.master)
    warehouse = (
        Warehouse(spark, options.warehouse, options.buckets, options.prefix)
        if options.warehouse
        else None
    )
    return Workspace(spark, options.data, warehouse)


def _parse_job_argument(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crosstally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="show all jobs").set_defaults(command=_list_jobs)

    def add_command(
        name: str, command: Any, summary: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="folder for the written tables",
        )
        subparser.add_argument(
            "--prefix", default="", help="prefix of the warehouse's catalog namespaces"
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="pieces per updated table",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        return subparser

    run_parser = add_command("run", _run, "run a job", needs_warehouse=False)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set",
        type=_parse_job_argument,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    response_parser = add_command(
        "load-answer", _load_answer, "load one cw answer from a folder of JSON pages"
    )
    response_parser.add_argument("pages")
    response_parser.add_argument(
        "--start", type=int, help="first year; default: this year"
    )
    response_parser.add_argument(
        "--end", type=int, help="last year; default: this year"
    )
    response_parser.add_argument(
        "--regions", nargs="+", help="country codes; default: all"
    )

    export_parser = add_command("load-export", _load_export, "load one fao export")
    export_parser.add_argument("bucket")
    export_parser.add_argument("file_name")

    watch_parser = add_command(
        "watch-exports",
        _watch_exports,
        "load the fao exports that arrive or are replaced in a bucket",
    )
    watch_parser.add_argument("bucket")
    watch_parser.add_argument(
        "--every",
        help="keep looking this often, such as '1 minute'; default: stop when caught up",
    )
    return parser
