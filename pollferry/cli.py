"""Command-line interface: one subcommand per job, with options derived from the job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from pollferry.jobs import JOBS
from pollferry.session import build_session, configure_shuffle_partitions
from pollferry.sources.formats import write_json, write_parquet
from pollferry.sources.storage import get_size_bytes

log = logging.getLogger(__name__)

REPORT_WRITERS = {"json": write_json, "parquet": write_parquet}
PREVIEW_ROWS = 20

OPTION_HELP = {
    "batch_bytes": "the text that one load batch should hold",
    "camps": "the most camps in a consultation",
    "consultation_key": "the consultation to copy, instead of the busiest",
    "every_seconds": "keep running, and look for new files at this interval",
    "files": "write this many files, instead of one per task",
    "files_per_batch": "take at most this many new files into a micro-batch",
    "keep_nulls": "write null fields instead of omitting them",
    "min_length": "the characters that a wording must have",
    "min_responses": "the responses that it takes to be reported",
    "min_share": "the part of all responses that makes a key hot",
    "per_stratum": "the responses to draw from each stratum",
    "refinements": "how often responses are moved to their nearest camp",
    "replace": "replace an earlier output instead of failing on it",
    "stages": "a folder in which to keep the joins' stages, to resume from",
    "targets": "the migrations to run",
    "top": "the length of each ranking",
    "topics": "the number of themes to look for",
    "updates": "the number of passes over the answers",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="pollferry", description="Migrate, audit and analyse consultation exports."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder that holds the export")
        if _writes_own_output(job):
            subparser.add_argument("output", help="the folder to write to")
        else:
            subparser.add_argument(
                "output",
                nargs="?",
                help="a new folder for the result, instead of a preview",
            )
            subparser.add_argument(
                "--format",
                choices=REPORT_WRITERS,
                default="json",
                help="default: %(default)s",
            )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print the result's schema and this many rows",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_get_argument_kwargs(option)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Exit with an error message and status 1 on an invalid path or option."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _run_job(args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"pollferry {args.job}: {exc}") from exc
    log.info("%s: finished", args.job)


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    spark = build_session(f"pollferry {args.job}", dict(args.conf))
    configure_shuffle_partitions(spark, get_size_bytes(spark, args.source))
    if _writes_own_output(job):
        result_df = job(spark, args.source, args.output, **options)
    else:
        result_df = job(spark, args.source, **options)
        if args.output is not None:
            result_df = REPORT_WRITERS[args.format](result_df, args.output)
    if args.show is not None or args.output is None:
        result_df.printSchema()
        result_df.show(PREVIEW_ROWS if args.show is None else args.show, truncate=False)


def _writes_own_output(job: Callable[..., DataFrame]) -> bool:
    return "output" in inspect.signature(job).parameters


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "source", "output")
    ]


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    help_text = OPTION_HELP[option.name]
    if option.annotation is bool:
        return {"action": "store_true", "help": help_text}
    value_type = next(
        hint
        for hint in get_args(option.annotation) or [option.annotation]
        if hint is not NoneType
    )
    return {
        "type": value_type,
        "nargs": "+" if get_origin(option.annotation) is Sequence else None,
        "default": option.default,
        "help": (
            help_text
            if option.default is None
            else f"{help_text} (default: %(default)s)"
        ),
    }


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
