"""CLI entry point: ``python -m stockloom JOB --input FOLDER [--output FOLDER] [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from stockloom.errors import StockloomError
from stockloom.folders import Folder
from stockloom.inventory import Inventory
from stockloom.jobs import Job, all_jobs
from stockloom.operators.stock import REFERENCE_WAREHOUSE
from stockloom.plans.sites.inputs import get_site_tables
from stockloom.session import build_session
from stockloom.sinks.reports import REPORT_FORMATS
from stockloom.sinks.tables import VersionedTable
from stockloom.sources.files import read_site_files
from stockloom.sources.tables import TABLE_FORMATS
from stockloom.streaming.inbox import Inbox

log = logging.getLogger(__name__)

# Maps a job parameter's type annotation to its argparse settings.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if it failed, was cancelled or had a feed rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    package_log = logging.getLogger("stockloom")
    error_handler = _ErrorTrackingHandler()
    package_log.setLevel(logging.INFO)
    package_log.addHandler(error_handler)
    try:
        _run_job(build_session(f"stockloom {args.job.__name__}"), args)
    except StockloomError as error:
        log.error("%s", error)
    finally:
        package_log.removeHandler(error_handler)
    return int(error_handler.seen)


class _ErrorTrackingHandler(logging.Handler):
    seen = False

    def emit(self, record: logging.LogRecord) -> None:
        self.seen |= record.levelno >= logging.ERROR


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    parameters = inspect.signature(args.job).parameters
    options = {name: getattr(args, name) for name in _get_job_options(args.job)}
    if "output_dir" in parameters:
        options["output_dir"] = args.output
    if "inbox" in parameters:
        options["inbox"] = Inbox(args.inbox, args.files_per_batch, args.interval)

    result = args.job(spark, _build_inventory(spark, args), **options)
    if args.output and "output_dir" not in parameters:
        result = VersionedTable(Folder(spark, args.output) / args.job.__name__).replace(
            result
        )
    if args.show:
        result.show(args.show, truncate=40)


def _build_inventory(spark: SparkSession, args: argparse.Namespace) -> Inventory:
    settings = {
        "reference_warehouse": args.reference_warehouse,
        "match_by_name": args.match_by_name,
        "run_date": args.run_date,
    }
    if args.input_format == "files":
        inventory = Inventory(spark, read_site_files(spark, args.input), **settings)
    else:
        inventory = Inventory(
            spark, args.input, file_format=args.input_format, **settings
        )
    if args.site is None:
        return inventory
    return Inventory(spark, get_site_tables(inventory, args.site), **settings)


def _get_job_options(job: Job) -> dict[str, dict]:
    """Return the argparse settings for each job parameter exposed as a CLI option."""
    type_hints = typing.get_type_hints(job)
    return {
        name: {
            "default": parameter.default,
            **_ARGPARSE_KWARGS_BY_TYPE[type_hints[name]],
        }
        for name, parameter in inspect.signature(job).parameters.items()
        if type_hints[name] in _ARGPARSE_KWARGS_BY_TYPE
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    add = common.add_argument
    add("--input", required=True, help="folder of input tables, or of raw files")
    add("--output", help="folder to publish to; without it the run is a trial")
    add("--input-format", choices=[*TABLE_FORMATS, "files"], default="parquet")
    add(
        "--site", type=int, help="take the input tables from the raw files of this site"
    )
    add(
        "--run-date",
        type=date.fromisoformat,
        help="default: the date of the latest report",
    )
    add("--reference-warehouse", default=REFERENCE_WAREHOUSE)
    add(
        "--match-by-name",
        action="store_true",
        help="take the first name that contains it",
    )
    add("--show", type=int, default=20, metavar="ROWS", help="result rows to print")

    parser = argparse.ArgumentParser(
        prog="stockloom", description="Warehouse stock jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            parents=[common],
            help=description.partition("\n")[0],
            description=description,
        )
        command.set_defaults(job=job)
        for option, kwargs in _get_job_options(job).items():
            choices = REPORT_FORMATS if option == "report_format" else None
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag, choices=choices, help="default: %(default)s", **kwargs
            )
        if "inbox" in inspect.signature(job).parameters:
            command.add_argument(
                "--inbox", help="where files land; default: the input table"
            )
            command.add_argument("--files-per-batch", type=int)
            command.add_argument(
                "--interval", help='keep watching, for example every "5 minutes"'
            )
    return parser
