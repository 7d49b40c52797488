"""Run a corpus query over a folder of input tables, and store its result as Parquet."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from callmeter.llm import queries
from callmeter.session import build_session

QUERIES = (
    queries.license_scan,
    queries.language_id,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.simhash_components,
    queries.site_line_dedup,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.token_planes,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named on the command line, creating a Spark session if none is given."""
    options = vars(_build_parser().parse_args(argv))
    query, master, result_path = (
        options.pop(name) for name in ("query", "master", "result")
    )
    logging.basicConfig()
    queries.log.setLevel(logging.INFO)
    query(spark or build_session(master), **options).write.parquet(result_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m callmeter.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        command.add_argument(
            "--result", required=True, help="a new folder for the result"
        )
        command.add_argument("--master", help="leave it out under spark-submit")
    tokens_parser = commands.choices["token_planes"]
    search_parser = commands.choices["nearest_neighbours"]
    tokens_parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    tokens_parser.add_argument(
        "--tokenizer-dir", help="by default the folder that TOKENIZER_DIR names"
    )
    search_parser.add_argument(
        "--k", type=int, default=argparse.SUPPRESS, help="neighbours per query"
    )
    return parser
