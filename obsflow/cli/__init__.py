"""Ingest, check and serve daily weather observations with Spark.

The exit status is 1 if a run or a quality check failed, and 2 if the command was refused.
"""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from obsflow.cli import commands
from obsflow.plans.catalog import JOBS
from obsflow.session import get_session
from obsflow.warehouse.layout import UnfinishedIngest


def _add_weather_codes_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--codes", help="weather codes, as Parquet or .csv (default: built in)"
    )


def _add_lookup_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--cities", required=True, help="the listed cities, as Parquet or .csv"
    )
    _add_weather_codes_argument(parser)


def _add_responses(
    parser: argparse.ArgumentParser, required: bool, may_fetch: bool = False
) -> None:
    origin = parser.add_mutually_exclusive_group(required=required)
    origin.add_argument("--responses", help="folder of landed responses")
    if may_fetch:
        origin.add_argument(
            "--endpoint", help="call this address; {source} stands for the source"
        )
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")


def _add_archive(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--archive", required=required, help="folder of the archive's answers"
    )


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    names = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        purpose = function.__doc__.splitlines()[0]
        named = names.add_parser(name, help=purpose, description=function.__doc__)
        named.add_argument(
            "--data", required=True, help="warehouse, or folder of <table>.parquet"
        )
        named.add_argument(
            "--output", help="new folder for the result (default: show it)"
        )
        named.add_argument("--rows", type=int, default=20, help="how many rows to show")


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="obsflow", description=__doc__)
    names = root.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable[..., int]) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        parser = names.add_parser(name, help=action.__doc__, description=action.__doc__)
        parser.set_defaults(action=action)
        if action is not commands.job:
            parser.add_argument(
                "--warehouse", required=True, help="folder of the warehouse"
            )
        return parser

    for action in [
        commands.ingest,
        commands.upsert,
        commands.screen,
        commands.load_archive,
    ]:
        parser = command(action)
        _add_lookup_arguments(parser)
        add_input = _add_archive if action is commands.load_archive else _add_responses
        add_input(parser, required=True)
        parser.add_argument(
            "--name", help="repeating a name only does what is still missing"
        )

    parser = command(commands.daily)
    _add_lookup_arguments(parser)
    _add_responses(parser, required=True, may_fetch=True)
    parser.add_argument("--source", required=True)
    parser.add_argument(
        "--city", action="append", help="may be repeated (default: all listed)"
    )
    parser.add_argument(
        "--date", default="today", help="YYYY-MM-DD (default: today in UTC)"
    )
    parser.add_argument("--run-type", default="daily")

    parser = command(commands.backfill)
    _add_lookup_arguments(parser)
    _add_responses(parser, required=True, may_fetch=True)
    parser.add_argument("--source", required=True)
    parser.add_argument("--city", required=True)
    parser.add_argument("--start-date", required=True, help="YYYY-MM-DD")
    parser.add_argument("--end-date", required=True, help="YYYY-MM-DD, included")

    parser = command(commands.backfill_table)
    _add_lookup_arguments(parser)
    _add_responses(parser, required=True, may_fetch=True)
    parser.add_argument(
        "--commands", required=True, help="the commands, as Parquet or .csv"
    )

    parser = command(commands.stream)
    _add_lookup_arguments(parser)
    parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--max-bytes", type=int, help="bound on the size of one instalment"
    )

    parser = command(commands.recover)
    _add_lookup_arguments(parser)
    _add_responses(parser, required=True)
    _add_archive(parser, required=False)
    parser.add_argument(
        "--source", required=True, help="the source of runs that left no raw event"
    )

    parser = command(commands.resume)
    _add_responses(parser, required=False)
    _add_archive(parser, required=False)

    parser = command(commands.check)
    parser.add_argument("--batch-id", help="the batch to record the results under")

    parser = command(commands.export)
    parser.add_argument("--output", required=True, help="folder for the three exports")

    parser = command(commands.report)
    parser.add_argument("--rows", type=int, default=20, help="rows to show per section")

    parser = command(commands.repair)
    _add_weather_codes_argument(parser)
    kinds = [
        "null-temperatures",
        "duplicates",
        "failing-checks",
        "abandoned-runs",
        "wording",
    ]
    parser.add_argument("damage", choices=kinds)

    parser = command(commands.rebuild)
    _add_weather_codes_argument(parser)
    parser.add_argument("--output", required=True, help="folder for the rebuilt table")

    parser = command(commands.import_tables)
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet each"
    )

    parser = command(commands.compact)
    parser.add_argument(
        "--monitor", action="append", default=[], help="also this monitor's folder"
    )

    command(commands.verify_schema)
    _add_job_subparsers(command(commands.job))
    return root


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    try:
        return options.action(SparkSession.getActiveSession() or get_session(), options)
    except (
        UnfinishedIngest,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as refusal:
        print(f"obsflow: {refusal}", file=sys.stderr)
        return 2
