"""Command-line interface: ``python -m flatlens NAME --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flatlens.plans import (
    audits,
    experiments,
    imports,
    ingestion,
    monitoring,
    offers,
    pages,
    preparation,
    refresh,
    reports,
    requests,
    serving,
    training,
)
from flatlens.session import build_session
from flatlens.sources.output import Output
from flatlens.streaming import jobs

MODULES = (
    pages,
    ingestion,
    offers,
    preparation,
    audits,
    reports,
    training,
    experiments,
    refresh,
    monitoring,
    requests,
    serving,
    jobs,
)

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

# These commands take an input file instead of a directory of tables.
FILE_COMMANDS = {"import_combined_csv": imports.import_combined_csv}
ALL_COMMANDS = FILE_COMMANDS | COMMANDS

PATH_OPTIONS = {
    "bundle_dir": ("--bundle", "bundle in place of the model tables"),
    "csv_path": ("--csv", "CSV files in place of the table of lines"),
    "listings_dir": ("--listings", "listing table to prepare in place of the input's"),
    "prepared_dir": ("--prepared", "output folder of prepare_listings, to search in"),
    "history_dir": ("--history", "stored price history in place of the re-scrapes"),
}
JOB_OPTIONS = (*PATH_OPTIONS, "candidates")
TRAINING_OPTIONS = {
    "trees": (int, "number of trees to train"),
    "learning_rate": (float, "share of each tree that is added to the model"),
    "depth": (int, "splits from a tree's root to its deepest leaf"),
    "row_share": (float, "share of the rows that each tree sees"),
    "feature_share": (float, "share of the features that each split may choose from"),
    "min_leaf_rows": (int, "fewest rows in a leaf"),
    "seed": (int, "seed of the sampling"),
}


def run_command(
    spark: SparkSession, name: str, input_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a query or job and save the result as table ``name``, unless it writes its own output."""
    command = ALL_COMMANDS[name]
    if "output_dir" in inspect.signature(command).parameters:
        return command(spark, input_dir, output_dir, **options)
    return Output(spark, output_dir).write(name, command(spark, input_dir, **options))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested query or job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    options = {
        name: provided_args[name] for name in JOB_OPTIONS if name in provided_args
    }
    hyperparams = {
        name: provided_args[name] for name in TRAINING_OPTIONS if name in provided_args
    }
    command_params = inspect.signature(ALL_COMMANDS[args.name]).parameters
    if not options.keys() <= command_params.keys() or (
        hyperparams and "settings" not in command_params
    ):
        parser.error(f"{args.name} does not take all of these options")
    if hyperparams:
        options["settings"] = replace(command_params["settings"].default, **hyperparams)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flatlens").setLevel(logging.INFO)
    result_df = run_command(
        build_session(), args.name, args.input, args.output, **options
    )
    if args.show:
        result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:32}{job.__doc__.splitlines()[0]}"
        for name, job in ALL_COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="flatlens",
        epilog="queries and jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=ALL_COMMANDS, metavar="NAME", help="query or job to run"
    )
    parser.add_argument(
        "--input", required=True, help="folder of the input tables, or CSV file"
    )
    parser.add_argument(
        "--output", required=True, help="folder for results, reports and state"
    )
    for name, (flag, help_text) in PATH_OPTIONS.items():
        parser.add_argument(flag, dest=name, help=help_text)
    for name, (arg_type, help_text) in TRAINING_OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )
    parser.add_argument(
        "--candidate",
        dest="candidates",
        action="append",
        nargs=3,
        type=float,
        metavar=("RATE", "DEPTH", "SAMPLING"),
        help="settings for tune_price_model to try; repeat it for each candidate",
    )
    parser.add_argument(
        "--show", type=int, default=10, help="result rows to print (default 10)"
    )
    return parser
