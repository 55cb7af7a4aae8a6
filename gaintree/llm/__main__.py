"""Command-line interface: `python -m gaintree.llm JOB TABLES OUTPUT` runs one corpus job and writes its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaintree.llm import plans
from gaintree.session import build_session

JOBS = (
    plans.url_verdicts,
    plans.toxicity_scores,
    plans.language_model_scores,
    plans.boilerplate_free_texts,
    plans.exact_duplicates,
    plans.near_duplicates,
    plans.similar_embeddings,
    plans.source_mix,
    plans.token_digests,
    plans.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="gaintree.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("tables", help="the folder of the standard tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
