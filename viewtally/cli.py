"""Command-line interface: ``profile`` runs the main job on a log folder, ``run`` runs any job on a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from viewtally.catalog import discover_jobs
from viewtally.plans.profile_run import Destination, Method, run_profile
from viewtally.sinks.database import STATISTICS_TABLE, DatabaseTable
from viewtally.sources.log_folder import LogFolder, daily_file_names, parse_file_list

_METHODS = {"at-once": Method.AT_ONCE, "by-file": Method.BY_FILE}

# Read the password from the environment, since command-line arguments are visible to other users on the host.
_PASSWORD_ENV_VAR = "VIEWTALLY_DB_PASSWORD"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewtally", description="Viewing-log analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    profile = commands.add_parser(
        "profile", help="build one profile per contract from JSON logs"
    )
    profile.set_defaults(command=_handle_profile)
    profile.add_argument("logs", help="the folder of JSON Lines files")
    files = profile.add_mutually_exclusive_group(required=True)
    files.add_argument(
        "--days",
        nargs=2,
        metavar=("START", "END"),
        help="an inclusive range, as yyyyMMdd",
    )
    files.add_argument("--files", metavar="NAMES", help="comma-separated file names")
    profile.add_argument("--method", choices=_METHODS, default="at-once")
    profile.add_argument(
        "--strict", action="store_true", help="fail on a duration that is no number"
    )
    profile.add_argument(
        "--show", type=int, default=0, metavar="N", help="print the first N profiles"
    )
    destination = profile.add_mutually_exclusive_group(required=True)
    destination.add_argument(
        "--csv",
        metavar="FOLDER",
        help="replace method1_result or method2_result in this folder",
    )
    destination.add_argument(
        "--jdbc",
        metavar="URL",
        help=f"append to a database; password in ${_PASSWORD_ENV_VAR}",
    )
    profile.add_argument("--table", default=STATISTICS_TABLE)
    profile.add_argument("--user")
    profile.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="a JSON object of further JDBC options",
    )

    run = commands.add_parser(
        "run", help="run a job or report on a folder of Parquet tables"
    )
    run.set_defaults(command=_handle_run)
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="see the command 'list'",
    )
    run.add_argument("data", help="the folder that holds the tables")
    run.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new Parquet folder"
    )

    commands.add_parser("list", help="list the jobs and reports").set_defaults(
        command=_handle_list
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("viewtally").getOrCreate()


def _build_destination(arguments: argparse.Namespace) -> Destination:
    if arguments.csv:
        return _METHODS[arguments.method].csv_folder(arguments.csv)
    options = (
        json.loads(arguments.jdbc_options.read_text()) if arguments.jdbc_options else {}
    )
    credentials = {
        "user": arguments.user,
        "password": os.environ.get(_PASSWORD_ENV_VAR),
    }
    properties = {
        key: str(value)
        for key, value in [*options.items(), *credentials.items()]
        if value is not None
    }
    return DatabaseTable(arguments.jdbc, arguments.table, properties)


def _handle_profile(arguments: argparse.Namespace) -> int:
    file_names = (
        daily_file_names(*arguments.days)
        if arguments.days
        else parse_file_list(arguments.files)
    )
    destination = _build_destination(arguments)
    selection = LogFolder(_get_spark_session(), arguments.logs).select(file_names)
    method = _METHODS[arguments.method]
    report = run_profile(
        selection, destination, method, strict=arguments.strict, show=arguments.show
    )
    print(json.dumps(asdict(report)))
    return 0 if report.files_read else 1


def _handle_run(arguments: argparse.Namespace) -> int:
    result = discover_jobs()[arguments.job](_get_spark_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return 0


def _handle_list(arguments: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if none of the requested files exist and 2 for invalid arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("viewtally").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except ValueError as error:
        print(f"viewtally: {error}", file=sys.stderr)
        return 2
