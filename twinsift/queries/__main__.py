"""Run a predefined query on a directory of Parquet tables, and print or write its result."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from twinsift.queries import (
    articles,
    changes,
    clusters,
    dump_jobs,
    duplicates,
    runs,
    texts,
    vectors,
)
from twinsift.runtime import SESSION_SETTINGS

QUERY_MODULES = (
    dump_jobs,
    articles,
    texts,
    vectors,
    duplicates,
    runs,
    clusters,
    changes,
)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments. Each public function in the query modules is a subcommand, with its docstring as help."""
    parser = ArgumentParser(prog="python -m twinsift.queries", description=__doc__)
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for module in QUERY_MODULES:
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                subparser = subparsers.add_parser(
                    name,
                    help=query.__doc__.replace("%", "%%"),
                    description=query.__doc__,
                )
                subparser.add_argument(
                    "data_dir", help="folder that holds the tables, as <name>.parquet"
                )
                subparser.add_argument(
                    "--output",
                    help="new Parquet folder for the result; without it, some rows print",
                )
                if "output_dir" in inspect.signature(query).parameters:
                    subparser.add_argument(
                        "--output-dir",
                        help="folder for the other files that this query writes",
                    )
                subparser.set_defaults(query=query, output_dir=None)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected query on the given Spark session."""
    query_kwargs = {"output_dir": args.output_dir} if args.output_dir else {}
    result = args.query(spark, args.data_dir, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    arguments = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("twinsift").setLevel(logging.INFO)
    with SparkSession.builder.appName("twinsift").config(
        map=SESSION_SETTINGS
    ).getOrCreate() as session:
        run(session, arguments)
