"""Command-line interface: ``python -m tillhouse COMMAND ...``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.catalog.pulls import PullFailed
from tillhouse.cli.commands import COMMANDS
from tillhouse.cli.options import OPTIONS, Job, key_and_value
from tillhouse.plans.stages import RunFailed
from tillhouse.quality.rules import ValidationError
from tillhouse.session import build_session
from tillhouse.sources.dataset import InputError

log = logging.getLogger("tillhouse")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a known job error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = Job(spark or build_session(args.master, dict(args.conf)), **vars(args))
    try:
        args.run(job)
    except (InputError, PullFailed, RunFailed, ValidationError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse",
        epilog="A table is a Parquet path, or table:NAME for a catalog table.",
    )
    parser.add_argument(
        "--master", help="such as local[8]; by default what spark-submit chose"
    )
    parser.add_argument(
        "--conf",
        type=key_and_value,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser
