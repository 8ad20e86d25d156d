"""The commands' arguments."""

import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from quotelake.cli import commands
from quotelake.ingest.files import LINE_PARSERS
from quotelake.ingest.scheduled import RETRY_SECONDS
from quotelake.jobs import discover_jobs, parse_job_arguments

# Registers a command with any groups of shared options, and returns its parser.
AddCommand = Callable[..., ArgumentParser]

_CLIENT_ARG_KWARGS = {
    "type": pkgutil.resolve_name,
    "help": "module:function that takes tickers, start and end",
}
_KEY_VALUE_ARG_KWARGS = {
    "type": lambda text: text.partition("=")[::2],
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """The arguments, with `command` set to the function to call, or to None for the list of jobs."""
    parser = ArgumentParser(
        prog="quotelake", description="Load, version and query daily stock quotes."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    parser.set_defaults(command=None, location=None, ref=None, as_of=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = subparsers.add_parser(
            name, help=summary(command), description=summary(command)
        )
        added.set_defaults(command=command)
        for add_options in shared:
            add_options(added)
        return added

    _add_load_commands(add)
    _add_read_commands(add)
    _add_maintenance_commands(add)
    _add_versioning_commands(add)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    args = parser.parse_args(argv)
    if args.ref and not args.location:
        parser.error("--ref needs the --location of a versioned table")
    if args.as_of and not args.ref:
        parser.error("--as-of needs a --ref")
    if args.command is commands.run:
        try:
            args.arguments = parse_job_arguments(
                discover_jobs()[args.job], dict(args.set)
            )
        except ValueError as error:
            parser.error(str(error))
    return args


def summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_load_commands(add: AddCommand) -> None:
    ingest = add(commands.ingest, _table_options, _ref_options, _guard_options)
    ingest.add_argument("--trade-date", required=True)
    ingest.add_argument("--tickers", required=True, help="comma-separated symbols")
    ingest.add_argument("--client", required=True, **_CLIENT_ARG_KWARGS)

    requests = add(
        commands.ingest_requests, _table_options, _ref_options, _guard_options
    )
    requests.add_argument("requests")
    provider = requests.add_mutually_exclusive_group(required=True)
    provider.add_argument("--client", **_CLIENT_ARG_KWARGS)
    provider.add_argument("--responses", help="a Parquet table of recorded responses")

    schedule = add(commands.schedule, _table_options, _ref_options, _range_options)
    source = schedule.add_mutually_exclusive_group(required=True)
    source.add_argument("--client", **_CLIENT_ARG_KWARGS)
    source.add_argument("--feed", help="a Parquet table of the long feed")
    schedule.add_argument(
        "--tickers", required=True, action="append", help="one list; may be repeated"
    )
    schedule.add_argument("--retry-seconds", type=float, default=RETRY_SECONDS)

    stream = add(commands.stream, _table_options, _ref_options)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoint", required=True)

    files = add(commands.load_files)
    files.add_argument("--landing", required=True)
    files.add_argument("--format", required=True, choices=LINE_PARSERS)
    files.add_argument("--table", required=True)
    files.add_argument(
        "--quarantine", required=True, help="the table for rejected lines"
    )


def _add_read_commands(add: AddCommand) -> None:
    add(commands.preview, _table_options, _ref_options, _time_options, _result_options)

    sql = add(
        commands.sql, _table_options, _ref_options, _time_options, _result_options
    )
    sql.add_argument("text")
    sql.add_argument("--param", help="binds :NAME", **_KEY_VALUE_ARG_KWARGS)

    add(commands.describe, _table_options)

    add(commands.metadata, _result_options).add_argument("pattern")

    run = add(commands.run, _result_options)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="the dataset folder")
    run.add_argument(
        "--set", help="one of the parameters that `jobs` lists", **_KEY_VALUE_ARG_KWARGS
    )


def _add_maintenance_commands(add: AddCommand) -> None:
    add(commands.upsert, _table_options, _feed_options)
    add(commands.upkeep, _table_options, _feed_options)
    add(commands.restate, _table_options, _range_options, _feed_options)
    add(commands.compact, _table_options).add_argument("new_table")


def _add_versioning_commands(add: AddCommand) -> None:
    add(commands.refs, _versioned_options, _result_options)
    add(commands.log, _versioned_options, _result_options).add_argument("ref")

    diff = add(commands.diff, _versioned_options, _result_options)
    diff.add_argument("old")
    diff.add_argument("new")

    for command in (commands.fork, commands.tag):
        new_ref = add(command, _versioned_options)
        new_ref.add_argument("name")
        new_ref.add_argument(
            "--source", default="main", help="the ref to start from (%(default)s)"
        )

    add(commands.delete_ref, _versioned_options).add_argument("name")

    rollback = add(commands.rollback, _versioned_options)
    rollback.add_argument("branch")
    rollback.add_argument("commit", type=int)

    promote = add(commands.promote, _versioned_options)
    promote.add_argument("source")
    promote.add_argument("targets", nargs="+")


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default="default.stock_prices", help="the quote table (%(default)s)"
    )
    parser.add_argument(
        "--location", help="the table's folder, for a catalog that does not know it"
    )


def _ref_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ref",
        help="use this branch or tag of the versioned table at --location instead",
    )


def _guard_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fill-gaps",
        action="store_true",
        help="complete a partly stored request, not skip it",
    )


def _range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", required=True, type=date.fromisoformat, help="the first day"
    )
    parser.add_argument(
        "--end", required=True, type=date.fromisoformat, help="the last day"
    )


def _feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, help="a Parquet table of the long feed"
    )


def _time_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="read --ref as it stood at this time (UTC)",
    )


def _versioned_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--location", required=True, help="the versioned table's folder"
    )


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=10, help="how many rows to show (%(default)s)"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
