"""Command-line interface for loading quotes, inspecting tables, managing versions and running built-in jobs."""

import logging
import sys
from collections.abc import Sequence

from quotelake.cli.arguments import parse_arguments, summary
from quotelake.errors import QuoteLakeError
from quotelake.jobs import discover_jobs, get_job_parameters
from quotelake.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it was rejected or failed."""
    args = parse_arguments(argv)
    if args.command is None:
        for name, job in discover_jobs().items():
            parameters = "".join(
                f" [{parameter.name}]" for parameter in get_job_parameters(job)
            )
            print(f"{name}{parameters}\n    {summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    try:
        args.command(build_session(args.cores), args)
    except QuoteLakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
