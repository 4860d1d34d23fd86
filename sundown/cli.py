"""Forecast how long circuit disconnects take."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sundown import domain, plans
from sundown.domain import CIRCUIT_ID, Months
from sundown.functions.errors import LARGE_ERROR_THRESHOLD
from sundown.jobs import retraining, scoring, training
from sundown.models.families import DEEP_GRIDS, FAMILIES, MODEL_TYPES, resolve_families
from sundown.models.model_set import ModelSet
from sundown.models.selection import SELECTOR_PARAMS
from sundown.operators import evaluation
from sundown.plans import extracts, inputs, jobs
from sundown.session import build_session
from sundown.sources import results
from sundown.sources.result_folders import read_result_folder
from sundown.sources.schemas import CIRCUIT_MASTER, FEEDBACK_ROWS
from sundown.sources.tables import read_file
from sundown.sources.warehouse import Database, monthly_partition_predicates

PASSWORD_VARIABLE = "SUNDOWN_JDBC_PASSWORD"


def _months(text: str) -> Months:
    first, _, last = text.partition("-")
    return Months(int(first), int(last or first))


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _grids(text: str) -> dict:
    return DEEP_GRIDS if text == "deep" else json.loads(Path(text).read_text())


def _read_input(
    spark: SparkSession,
    path: str,
    args: argparse.Namespace,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read an input file. The target and prediction columns are doubles unless the schema declares their type."""
    default_types = dict.fromkeys(
        [args.target, getattr(args, "prediction", domain.PREDICTION)], "double"
    )
    return read_file(
        spark,
        path,
        required,
        default_types | dict(FEEDBACK_ROWS.types),
        args.multi_line,
    )


def _load_labelled_examples(
    spark: SparkSession, args: argparse.Namespace
) -> training.Examples:
    if args.file:
        return training.Examples(_read_input(spark, args.file, args, [args.target]))
    return training.Examples.from_warehouse(
        inputs.extracts(spark, args.data, args.divisions), args.months
    )


def _build_settings(
    args: argparse.Namespace, defaults: training.Settings
) -> training.Settings:
    fields = (
        "target",
        "months",
        "seed",
        "trees",
        "candidates",
        "grids",
        "selection",
        "selector_trees",
        "monthly_rows",
    )
    recipe = replace(defaults.recipe, partitions=args.partitions)
    models = resolve_families(args.models)
    return replace(
        defaults,
        models=models,
        recipe=recipe,
        **{name: getattr(args, name) for name in fields},
    )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, tune, blend and save models, and show their held-out metrics."""
    result = training.train(
        _load_labelled_examples(spark, args),
        args.output,
        _build_settings(args, training.FULL_TRAINING_SETTINGS),
    )
    return evaluation.compute_regression_metrics(
        evaluation.pairs(result.tested, result.model_set.names), ["model"]
    )


def evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate the saved models on labelled data."""
    labelled_df = _load_labelled_examples(spark, args).rows
    return scoring.evaluate(
        ModelSet.load(spark, f"{args.output}/models"),
        labelled_df,
        args.output,
        args.target,
    )


def predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a CSV or Parquet file with every saved model."""
    input_df = _read_input(spark, args.file, args)
    return scoring.predict(
        ModelSet.load(spark, f"{args.output}/models"),
        input_df,
        args.output,
        args.target,
    )


def monthly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the circuits whose migration has not started, training base models first if none are stored."""
    return jobs.monthly_scoring_job(spark, args.data, args.output, args.months)


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Analyse the prediction errors in a feedback file, retrain with it, and score a file of upcoming rows."""
    required = (
        [CIRCUIT_ID, args.target]
        if args.originals
        else [CIRCUIT_ID, args.target, args.prediction]
    )
    input_specs = (
        (args.training, [args.target]),
        (args.feedback, required),
        (args.upcoming, []),
    )
    input_dfs = [_read_input(spark, path, args, cols) for path, cols in input_specs]
    settings = _build_settings(args, retraining.RETRAINING_SETTINGS)
    if args.originals:
        return retraining.retrain_from_originals(
            *input_dfs, args.originals, args.output, settings, args.threshold
        )
    return retraining.retrain_with_feedback(
        *input_dfs, args.output, settings, args.prediction, args.threshold
    )


def rank(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank models using the summary and metrics files in a folder of past experiments."""
    return results.build_file_rankings(read_result_folder(spark, args.folder))


def land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the given months of the circuit table over JDBC and reconcile the row counts."""
    options = dict(option.split("=", 1) for option in args.option)
    if password := os.environ.get(PASSWORD_VARIABLE):
        options["password"] = password
    source = Database(args.url, options).table(
        spark, args.table, CIRCUIT_MASTER, monthly_partition_predicates(args.months)
    )
    return extracts.warehouse_landing(spark, source, args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query; use the 'list' command to see them all."""
    query_fn = plans.get_all_queries()[args.name]
    accepts_output = "output" in inspect.signature(query_fn).parameters
    return (
        query_fn(spark, args.data, output=args.output)
        if accepts_output
        else query_fn(spark, args.data)
    )


def describe_queries() -> str:
    lines = []
    for topic in plans.TOPICS:
        lines.append(f"{topic}:")
        lines += [
            f"  {name:30} {query_fn.__doc__.splitlines()[0]}"
            for name, query_fn in plans.get_topic_queries(topic).items()
        ]
    return "\n".join(lines)


def _add_labelled_source_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of the warehouse tables")
    source.add_argument("--file", help="CSV or Parquet file of labelled rows")
    command.add_argument(
        "--months",
        type=_months,
        default=domain.TRAINING_MONTHS,
        help="such as 202301-202412",
    )
    command.add_argument(
        "--divisions", type=_names, default=domain.DIVISIONS, help="comma-separated"
    )


def _add_training_options(
    command: argparse.ArgumentParser, defaults: training.Settings
) -> None:
    choices = ",".join([*FAMILIES, *MODEL_TYPES])
    command.add_argument(
        "--models", type=_names, default=defaults.models, help=f"some of {choices}"
    )
    command.add_argument("--seed", type=int, default=defaults.seed)
    command.add_argument(
        "--trees", type=int, default=defaults.trees, help="trees per model"
    )
    command.add_argument(
        "--candidates",
        type=int,
        default=defaults.candidates,
        help="settings to try per model",
    )
    command.add_argument(
        "--selection",
        choices=SELECTOR_PARAMS,
        default=defaults.selection,
        help="what picks the features",
    )
    command.add_argument(
        "--selector-trees",
        type=int,
        default=defaults.selector_trees,
        help="trees that pick features",
    )
    command.add_argument(
        "--grids",
        type=_grids,
        default={},
        help="'deep', or a JSON file of search spaces by model",
    )
    command.add_argument(
        "--partitions",
        type=int,
        default=defaults.recipe.partitions,
        help="tasks that share a fit",
    )
    command.add_argument(
        "--monthly-rows",
        type=int,
        default=defaults.monthly_rows,
        help="sample size per month",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sundown", description=__doc__)
    subparsers = parser.add_subparsers(dest="mode", required=True)
    subparsers.add_parser("list", help="Describe the ready-made queries.")
    commands = {}
    for handler in (train, evaluate, predict, monthly, retrain, rank, land, query):
        command = commands[handler] = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if handler is not rank:
            command.add_argument(
                "--output",
                required=handler is not query,
                help="folder for models, tables and reports",
            )
        command.add_argument(
            "--save", help="new folder to write the shown result to, as Parquet"
        )
        command.add_argument(
            "--master", help="Spark master; left to spark-submit by default"
        )
        if handler in (train, evaluate, predict, retrain):
            command.add_argument(
                "--target",
                type=str.lower,
                default=domain.DURATION,
                help="column of the true days",
            )
            command.add_argument(
                "--multi-line",
                action="store_true",
                help="allow line breaks in quoted CSV fields",
            )

    _add_labelled_source_options(commands[train])
    _add_training_options(commands[train], training.FULL_TRAINING_SETTINGS)
    _add_labelled_source_options(commands[evaluate])
    commands[predict].add_argument(
        "--file", required=True, help="CSV or Parquet file; the target may be absent"
    )
    commands[monthly].add_argument(
        "--data", required=True, help="folder of the warehouse tables"
    )
    commands[monthly].add_argument(
        "--months", type=_months, default=domain.SCORING_MONTHS
    )

    command = commands[retrain]
    command.add_argument(
        "--training", required=True, help="file of the original training rows"
    )
    command.add_argument(
        "--feedback", required=True, help="file with true and predicted durations"
    )
    command.add_argument(
        "--upcoming", required=True, help="file to score with the retrained models"
    )
    command.add_argument(
        "--originals",
        help="output folder of the models to improve; they then score the feedback",
    )
    command.add_argument(
        "--prediction",
        type=str.lower,
        default=domain.PREDICTION,
        help="column of the predicted days",
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=LARGE_ERROR_THRESHOLD,
        help="relative error of a large miss",
    )
    command.add_argument(
        "--months",
        type=_months,
        default=retraining.RETRAINING_SETTINGS.months,
        help="months to train on",
    )
    _add_training_options(command, retraining.RETRAINING_SETTINGS)

    commands[rank].add_argument(
        "--folder",
        required=True,
        help="folder with a numbered subfolder per experiment",
    )

    command = commands[land]
    command.add_argument(
        "--url",
        required=True,
        help=f"JDBC URL; a password is taken from ${PASSWORD_VARIABLE}",
    )
    command.add_argument(
        "--table", required=True, help="the circuit table's name in the database"
    )
    command.add_argument(
        "--months", type=_months, required=True, help="such as 202301-202502"
    )
    command.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark JDBC option",
    )

    commands[query].add_argument(
        "name", choices=plans.get_all_queries(), metavar="name"
    )
    commands[query].add_argument("--data", required=True, help="folder of the tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.mode == "list":
        print(describe_queries())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sundown").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = args.run(spark, args)
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(truncate=40)
