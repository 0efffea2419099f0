"""Command-line interface: find or remove near duplicates in a dump, evaluate the search, or show saved metrics."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from twinsift.operators.metric_reports import report_of
from twinsift.plans.deduplication import deduplicate_dump
from twinsift.plans.evaluation import evaluate_accuracy, study_scaling
from twinsift.plans.search import report_pairs, search_dump
from twinsift.runtime import SESSION_SETTINGS
from twinsift.settings import (
    MAX_EVALUATED_DOCS,
    MAX_REPORTED_PAIRS,
    SCALING_FRACTIONS,
    ArticleFilter,
    SearchSettings,
    study_fractions,
)
from twinsift.sources.dumps import UnreadableDumpError
from twinsift.sources.files import emit_json
from twinsift.sources.metrics import read_metrics
from twinsift.sources.pair_files import read_pairs, write_pairs_csv

# Each entry is (CLI flag, SearchSettings field, type, help text).
_SEARCH_OPTIONS = (
    ("--sample-fraction", "sample_fraction", float, "share of the articles to search"),
    (
        "--num-partitions",
        "num_partitions",
        int,
        "partitions for hashing the articles; 0 keeps those of the input",
    ),
    ("--num-features", "num_features", int, "size of the feature space"),
    ("--min-token-length", "min_token_length", int, "shorter tokens are ignored"),
    (
        "--num-hash-tables",
        "num_hash_tables",
        int,
        "each further table multiplies the miss rate by the threshold",
    ),
    (
        "--rows-per-band",
        "rows_per_band",
        int,
        "hash functions per band; follows from the threshold if left out",
    ),
    (
        "--jaccard-distance-threshold",
        "max_distance",
        float,
        "pairs must be closer than this",
    ),
    ("--seed", "seed", int, "fixes the sample and the hash functions"),
)


def _parse_fractions(text: str) -> list[float] | None:
    return (
        None
        if text == "auto"
        else [float(part) for part in text.replace(",", " ").split()]
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="twinsift",
        description=__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "--input", help="dump file, folder or glob pattern; a path or a URI"
    )

    add = parser.add_argument_group("pair search").add_argument
    add("--output", help="Parquet folder to overwrite with the pairs")
    add("--report", action="store_true", help="print the totals and the closest pairs")
    add("--csv", help="folder to overwrite with the pairs as CSV, closest first")
    add(
        "--deduplicate",
        action="store_true",
        help="write a dump without near duplicates to --output, not pairs",
    )
    for flag, name, arg_type, help_text in _SEARCH_OPTIONS:
        add(
            flag,
            dest=name,
            type=arg_type,
            default=getattr(SearchSettings, name),
            help=help_text,
        )

    add = parser.add_argument_group("which pages are articles").add_argument
    add(
        "--namespace",
        type=int,
        default=ArticleFilter.namespace,
        help="the namespace of articles",
    )
    add(
        "--min-text-length",
        type=int,
        default=ArticleFilter.min_text_length,
        help="shorter texts are stubs",
    )
    add("--keep-redirects", action="store_true", help="count redirects as articles")

    add = parser.add_argument_group("measuring instead of searching").add_argument
    add(
        "--eval-scaling",
        action="store_true",
        help="time growing samples; wins over --eval-accuracy",
    )
    add(
        "--scaling-fractions",
        type=_parse_fractions,
        default=SCALING_FRACTIONS,
        help="comma-separated, or auto",
    )
    add(
        "--eval-accuracy",
        action="store_true",
        help="score the search against the exact pairs",
    )
    add(
        "--max-docs-bruteforce",
        type=int,
        default=MAX_EVALUATED_DOCS,
        help="skip larger samples; -1 for no limit",
    )
    add("--metrics-json", help="file for the figures, which are otherwise printed")
    add(
        "--show-metrics",
        metavar="FILE",
        help="print a stored metrics file and its report; needs no --input",
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the arguments and collect the search options in ``settings``. Exit with an error if they are invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.input or args.show_metrics):
        parser.error("this job needs --input")
    if not (
        args.output or args.eval_scaling or args.eval_accuracy or args.show_metrics
    ):
        parser.error("the pair search needs --output")
    article_filter = ArticleFilter(
        args.namespace, args.min_text_length, drop_redirects=not args.keep_redirects
    )
    search_kwargs = {name: getattr(args, name) for _, name, *_ in _SEARCH_OPTIONS}
    try:
        args.settings = SearchSettings(article_rule=article_filter, **search_kwargs)
    except ValueError as error:
        parser.error(str(error))
    return args


def _run_search(spark: SparkSession, args: Namespace) -> None:
    search_dump(spark, args.input, args.output, args.settings)
    if args.csv:
        write_pairs_csv(read_pairs(spark, args.output), args.csv)
    if args.report:
        report_pairs(spark, args.output).show(MAX_REPORTED_PAIRS, truncate=False)


def _show_metrics(spark: SparkSession, path: str) -> None:
    for (metrics_json,) in (
        read_metrics(spark, path)
        .orderBy("file_path")
        .select("metrics_json")
        .toLocalIterator()
    ):
        print(
            metrics_json.rstrip(),
            *(line for _, line in report_of(metrics_json)),
            sep="\n",
        )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the job selected by ``args`` on the given Spark session."""
    if args.show_metrics:
        _show_metrics(spark, args.show_metrics)
    elif args.eval_scaling:
        fractions = args.scaling_fractions
        if fractions is None:
            fractions = study_fractions(args.sample_fraction)
        emit_json(
            spark,
            study_scaling(spark, args.input, fractions, args.settings),
            args.metrics_json,
        )
    elif args.eval_accuracy:
        max_docs = args.max_docs_bruteforce if args.max_docs_bruteforce >= 0 else None
        emit_json(
            spark,
            evaluate_accuracy(spark, args.input, args.settings, max_docs),
            args.metrics_json,
        )
    elif args.deduplicate:
        deduplicate_dump(spark, args.input, args.output, args.settings)
    else:
        _run_search(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a Spark session and run the job."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("twinsift").setLevel(logging.INFO)
    with SparkSession.builder.appName("twinsift").config(
        map=SESSION_SETTINGS
    ).getOrCreate() as spark:
        try:
            run(spark, args)
        except (FileNotFoundError, FileExistsError, UnreadableDumpError) as error:
            raise SystemExit(f"twinsift: {error}") from error
