"""Command-line entry point: ``python -m tillroll.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import jobs
from tillroll.session import session_builder

JOBS = (
    jobs.substring_dedup,
    jobs.suffix_array_dedup,
    jobs.jaccard_join,
    jobs.decontamination,
    jobs.license_scan,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.token_counts,
    jobs.packing,
    jobs.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus directory and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "tillroll.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("data_dir", help="folder with the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
