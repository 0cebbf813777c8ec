"""Run a ready-made corpus query, and write its result as a new Parquet table."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playtally.llm import queries

_QUERIES = (
    queries.benchmark_contamination,
    queries.corpus_languages,
    queries.domain_mixing_rates,
    queries.near_duplicate_classes,
    queries.nearest_vectors,
    queries.page_main_text,
    queries.repeated_passages,
    queries.token_length_histogram,
    queries.url_verdicts,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m playtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="QUERY", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="a corpus folder"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="the table to write"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"playtally {args.name}").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
