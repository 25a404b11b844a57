"""Run a predefined query: ``python -m wavegrade.llm QUERY CORPUS_FOLDER OUTPUT_FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wavegrade.llm import queries
from wavegrade.session import build_session

_QUERIES = (
    queries.benchmark_contamination,
    queries.byte_bpe_round_trip,
    queries.corpus_languages,
    queries.deduplicated_lines,
    queries.document_token_counts,
    queries.filter_interactions,
    queries.near_duplicate_classes,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.page_languages,
    queries.quality_scores,
    queries.secret_spans,
    queries.source_divergences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wavegrade.llm", description="Apply one operator to a whole corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "corpus", help="holds the input tables as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
