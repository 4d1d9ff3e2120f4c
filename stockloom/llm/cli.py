"""Command-line interface: ``python -m stockloom.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stockloom.errors import StockloomError
from stockloom.folders import Folder
from stockloom.llm import queries
from stockloom.session import build_session
from stockloom.sinks.tables import VersionedTable

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOBS = (
    queries.quality_verdicts,
    queries.line_dedup,
    queries.simhash_groups,
    queries.substring_dedup,
    queries.license_findings,
    queries.language_predictions,
    queries.source_mix,
    queries.token_ids,
    queries.converted_archives,
    queries.embedding_neighbours,
    queries.document_likelihoods,
    queries.source_divergence,
    queries.corpus_manifest,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run one of ``jobs``. Unless it writes its own output, publish its result as a table."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockloom").setLevel(logging.INFO)
    job_name = args.job.__name__
    spark = build_session(f"stockloom {job_name}")
    try:
        if "output_dir" in inspect.signature(args.job).parameters:
            result_df = args.job(spark, args.input, output_dir=args.output)
        else:
            table = VersionedTable(Folder(spark, args.output) / job_name)
            result_df = table.replace(args.job(spark, args.input))
    except StockloomError as error:
        log.error("%s", error)
        return 1
    if args.show:
        result_df.show(args.show, truncate=40)
    return 0


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Prepare text corpora on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of input tables or archives"
        )
        subparser.add_argument("--output", required=True, help="folder to publish to")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser
