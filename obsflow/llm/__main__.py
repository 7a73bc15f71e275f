"""Run one corpus operator with its production settings and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from obsflow.llm import jobs
from obsflow.session import get_session
from obsflow.sources import files

_JOBS = (
    jobs.quality_scores,
    jobs.rule_verdicts,
    jobs.repeated_substrings,
    jobs.deduplicated_lines,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.language_model_scores,
    jobs.predicted_languages,
    jobs.personal_data,
    jobs.packed_sequences,
)


def _build_parser() -> argparse.ArgumentParser:
    root_parser = argparse.ArgumentParser(
        prog="python -m obsflow.llm", description=__doc__
    )
    subparsers = root_parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        parser.add_argument(
            "--data", required=True, help="folder with one <table>.parquet each"
        )
        parser.add_argument("--output", required=True, help="new folder for the result")
        parser.set_defaults(job=job)
    return root_parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    # Fail fast: the write also rejects an existing path, but only after most of the job has run.
    if files.exists(spark, options.output):
        parser.error(f"{options.output} already exists")
    options.job(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
