"""Command-line interface to list jobs, run a job, or run steps of the four studies."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from statloom.plans.all_studies import STEPS, STUDIES, run_all_studies
from statloom.plans.catalog import discover_jobs, get_job_summary
from statloom.session import get_session
from statloom.sources.schema import SchemaError
from statloom.sources.store import ResultStore
from statloom.streaming.sinks import TriggerConfig
from statloom.studies import MissingStepError

_JobRegistry = Mapping[str, Callable[..., DataFrame]]

# Job options for which None means no limit.
_LIMIT_OPTION_HELP = {
    "max_rows_per_sheet": "for workbooks: the rows to take from each sheet",
    "max_training_rows": "for a classifier: the rows to train on",
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form KEY=VALUE")
    return name, value


def _parse_limit(text: str) -> int | None:
    if text != "all" and not text.isdecimal():
        raise argparse.ArgumentTypeError(f"'{text}' is neither a number nor 'all'")
    return None if text == "all" else int(text)


def _build_parser(available: _JobRegistry) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="folder that holds the input tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )

    parser = argparse.ArgumentParser(
        prog="statloom", description="Statistical studies on large tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job and show its first rows"
    )
    job_parser.add_argument(
        "name",
        choices=list(available),
        metavar="NAME",
        help="a job shown by 'statloom list'",
    )
    job_parser.add_argument(
        "--output",
        help="folder for the whole result and anything else that the job saves",
    )
    job_parser.add_argument(
        "--columns",
        nargs="+",
        help="for the house jobs: the features or measures to use",
    )
    job_parser.add_argument(
        "--seed", type=int, help="for splits and resampling: another draw"
    )
    for name, help_text in _LIMIT_OPTION_HELP.items():
        flag = f"--{name.replace('_', '-')}"
        job_parser.add_argument(
            flag,
            type=_parse_limit,
            default=argparse.SUPPRESS,
            metavar="N",
            help=f"{help_text}, or 'all'",
        )
    job_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="for a stream: the most input files in one batch",
    )
    job_parser.add_argument(
        "--every",
        help="for a stream: keep running, and look for input at this interval",
    )

    studies_parser = subparsers.add_parser(
        "studies", parents=[common_parser], help="run the studies, or resume them"
    )
    studies_parser.add_argument(
        "--output", required=True, help="folder for the studies' tables and models"
    )
    studies_parser.add_argument(
        "--steps",
        nargs="+",
        choices=[*STUDIES, *STEPS],
        metavar="STEP",
        help="any of: %(choices)s",
    )
    studies_parser.add_argument(
        "--rerun", action="store_true", help="also repeat the steps that have finished"
    )
    return parser


def _get_job_options(args: argparse.Namespace, available: _JobRegistry) -> dict:
    """Convert CLI options to the job's keyword arguments. Unsupported options cause a usage error."""
    job_params = inspect.signature(available[args.name]).parameters
    trigger = TriggerConfig(args.files_per_batch, args.every)
    cli_options = {
        "columns": args.columns,
        "seed": args.seed,
        "pace": None if trigger == TriggerConfig() else trigger,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    options |= {
        name: value for name, value in vars(args).items() if name in _LIMIT_OPTION_HELP
    }
    if unsupported := sorted(options.keys() - job_params.keys()):
        _build_parser(available).error(
            f"{args.name} has no setting for: {', '.join(unsupported)}"
        )
    return {**options, "output": args.output} if "output" in job_params else options


def _run_job(args: argparse.Namespace, available: _JobRegistry) -> DataFrame:
    options = _get_job_options(args, available) if args.command == "job" else {}
    spark = get_session(args.master, dict(args.conf))
    if args.command == "studies":
        return run_all_studies(spark, args.source, args.output, args.steps, args.rerun)
    result = available[args.name](spark, args.source, **options)
    return (
        ResultStore(spark, args.output).write(args.name, result)
        if args.output
        else result
    )


def main(
    argv: Sequence[str] | None = None, available: _JobRegistry | None = None
) -> int:
    """Run a command and return its exit code. ``available`` defaults to the jobs in the catalog."""
    available = available or discover_jobs()
    args = _build_parser(available).parse_args(argv)
    if args.command == "list":
        for name, job in available.items():
            print(f"{name}\n    {get_job_summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("statloom").setLevel(logging.INFO)
    try:
        _run_job(args, available).show()
    except (FileNotFoundError, MissingStepError, SchemaError) as error:
        print(f"statloom: {error}", file=sys.stderr)
        return 1
    return 0
