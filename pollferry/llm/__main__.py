"""``python -m pollferry.llm JOB CORPUS OUTPUT`` runs one operator on a corpus directory and writes the result."""

import argparse
import inspect
from collections.abc import Sequence

from pollferry.llm import queries
from pollferry.session import build_session, configure_shuffle_partitions
from pollferry.sources.formats import write_parquet
from pollferry.sources.storage import exists, get_size_bytes

JOBS = (
    queries.line_dedup,
    queries.toxicity,
    queries.licence_scan,
    queries.decontamination,
    queries.exact_dedup,
    queries.jaccard_join,
    queries.personal_data,
    queries.warc_round_trip,
    queries.source_mixing,
    queries.quality,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, failing fast if the output path already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m pollferry.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("corpus", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session(f"pollferry {args.job.__name__}")
    if exists(spark, args.output):
        parser.error(f"The output {args.output} exists already.")
    configure_shuffle_partitions(spark, get_size_bytes(spark, args.corpus))
    write_parquet(args.job(spark, args.corpus), args.output)


if __name__ == "__main__":
    main()
