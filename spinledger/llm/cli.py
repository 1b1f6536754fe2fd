"""Command-line interface for the corpus queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spinledger.llm import queries
from spinledger.session import build_session

QUERIES = (
    queries.compression_quality,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.page_texts,
    queries.license_scan,
    queries.secret_scan,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.source_mix,
    queries.piece_ids,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query over a folder of corpus tables."""
    args = _build_parser().parse_args(argv)
    result_df = args.query(spark or build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spinledger.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = commands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else show some rows"
        )
    return parser
