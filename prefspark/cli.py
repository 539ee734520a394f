"""Command-line interface with one subcommand per file job and one that runs any built-in query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from prefspark.jobs.derived_tables import write_derived_tables
from prefspark.jobs.like_prediction import predict_delivery, run_study
from prefspark.jobs.load_files import FILE_NAMES, Delivery, load_file
from prefspark.jobs.split_files import split_rating_files, write_standard_splits
from prefspark.plans import (
    baselines,
    estimates,
    exploration,
    features,
    feed,
    models,
    quality,
    rating_graph,
    splits,
    upkeep,
)
from prefspark.session import build_session
from prefspark.sources.delimited import FORMATS, accepted, read_delimited
from prefspark.sources.scratch import materialize
from prefspark.sources.tables import write_table

_PLAN_MODULES = (
    quality,
    exploration,
    features,
    splits,
    models,
    baselines,
    rating_graph,
    estimates,
    upkeep,
    feed,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in _PLAN_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(), args).show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="prefspark", description="Rating analytics and like prediction."
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    output_parsers = (
        add_command("study", _study),
        add_command("derive", _derive),
        add_command("predict", _predict),
    )
    for subparser in (add_command("check", _check), *output_parsers):
        subparser.add_argument("input", help="folder with the three text files")
        for table, file_name in FILE_NAMES.items():
            subparser.add_argument(
                f"--{table}",
                default=file_name,
                metavar="NAME",
                help=f"default: {file_name}",
            )
    for subparser in output_parsers:
        subparser.add_argument("output")

    load_parser = add_command("load", _load)
    holdout_parser = add_command("holdout", _holdout)
    splits_parser = add_command("splits", _splits)
    load_parser.add_argument("table", choices=list(FORMATS))
    for subparser in (load_parser, holdout_parser, splits_parser):
        subparser.add_argument("output")
    holdout_parser.add_argument(
        "start", type=int, help="each user's first line to hold out, from 1"
    )
    holdout_parser.add_argument(
        "stop", type=int, help="each user's last line to hold out"
    )
    holdout_parser.add_argument(
        "max_test", type=int, help="most lines in the test set; 0 for no cap"
    )
    for subparser in (load_parser, holdout_parser, splits_parser):
        subparser.add_argument("files", nargs="+")

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=list(named_queries()), metavar="name")
    query_parser.add_argument("data_dir", help="folder with the Parquet tables")
    query_parser.add_argument(
        "--output",
        help="folder for the tables, models or checkpoints that the query stores",
    )
    query_parser.add_argument(
        "--result",
        help="path of a new Parquet table for the rows that the query returns",
    )
    return parser


def _file_names(args: argparse.Namespace) -> dict[str, str]:
    return {table: getattr(args, table) for table in FILE_NAMES}


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on the quality of a delivery."""
    return Delivery.read(spark, args.input, _file_names(args)).quality_report()


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole study on a delivery and compare the two models."""
    return run_study(spark, args.input, args.output, _file_names(args))


def _derive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a delivery's wide table, profiles, genre preferences and feature table."""
    return write_derived_tables(spark, args.input, args.output, _file_names(args))


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save both models on a delivery, and write their predictions for its test ratings."""
    return predict_delivery(spark, args.input, args.output, _file_names(args))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load text files into a typed table, quarantining malformed lines."""
    return load_file(spark, args.table, args.files, args.output)


def _holdout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the lines of rating files into train and test sets, per user."""
    return split_rating_files(
        spark, args.output, args.start, args.stop, args.max_test, args.files
    )


def _splits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the five folds and two holdouts of rating files."""
    ratings = materialize(
        accepted(read_delimited(spark, args.files, FORMATS["ratings"]))
    )
    return write_standard_splits(ratings, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables."""
    query = named_queries()[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.data_dir, **options)
    return write_table(result, args.result) if args.result else result
