"""Command-line interface that runs one corpus job on stored tables and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from swipesieve.llm import jobs
from swipesieve.session import build_session
from swipesieve.storage.scratch import temporary_results

JOBS = (
    jobs.quality_rule_verdicts,
    jobs.quality_scores,
    jobs.url_verdicts,
    jobs.license_summary,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.deduplicated_lines,
    jobs.archived_pages,
    jobs.source_mix,
    jobs.packed_layout,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified in ``argv`` and clean up its intermediate results once the output is written."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark = spark or build_session()
    with temporary_results(spark):
        job(spark, **options).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m swipesieve.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    commands = {}
    for job in JOBS:
        command = commands[job] = subparsers.add_parser(
            job.__name__, help=job.__doc__, argument_default=argparse.SUPPRESS
        )
        command.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="the folder of the input tables",
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(job=job)
    commands[jobs.near_copies].add_argument(
        "--percent", type=int, help="the similarity from which texts are linked"
    )
    commands[jobs.archived_pages].add_argument(
        "--archive-dir", help="the folder for the WARC files and their index"
    )
    commands[jobs.packed_layout].add_argument(
        "--tokenizer-dir", help=f"the folder that holds {jobs.TOKENIZER_FILE}"
    )
    return parser
