"""Parsers for the summary, metrics and settings files that experiments write.

All functions take a DataFrame with one row per file: ``file_id``, ``experiment_id``, ``file_name`` and ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.functions import text
from sundown.operators.ranking import first_row, row_number_within

METRICS = ("MAE", "MSE", "RMSE", "R2")
FILE_COLUMNS = ("file_id", "experiment_id", "file_name")

NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the newline before a section heading: a line that ends in a colon and is underlined with dashes.
SECTION_BOUNDARY_PATTERN = r"\n(?=[^\n]*+(?<=:)\n-++(?:\n|\z))"
SETTING_SEPARATOR = ": "


def _file_name_matches(prefix: str, suffix: str) -> Column:
    return F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix)


def parse_summary_sections(results_df: DataFrame) -> DataFrame:
    """Parse text files into one row per model section. Splitting first keeps matches from spanning sections."""
    content = F.concat(F.lit("\n"), F.replace("content", F.lit("\r\n"), F.lit("\n")))
    exploded_df = results_df.where(F.col("file_name").endswith(".txt")).select(
        *FILE_COLUMNS,
        F.posexplode(F.split(content, SECTION_BOUNDARY_PATTERN)).alias(
            "section_no", "section"
        ),
    )
    sections_df = exploded_df.where("section_no > 0")
    body = F.substring_index("section", "\n\n", 1)

    def extract_metric(name: str) -> Column:
        raw_value = F.regexp_extract(body, rf"\n{name}: ({NUMBER_PATTERN})(?:\n|\z)", 1)
        return F.nullif(raw_value, F.lit("")).cast("double").alias(name.lower())

    model = F.substring_index("section", ":\n", 1).alias("model")
    return sections_df.select(
        "file_id",
        "section_no",
        "experiment_id",
        "file_name",
        model,
        *map(extract_metric, METRICS),
    )


def _parse_model_lines(metrics_files_df: DataFrame) -> DataFrame:
    """Parse the first line per file and model into ``cells``, with the header's column names in ``names``."""

    def split_metric_cells(line: Column) -> Column:
        return F.filter(F.split(line, ","), lambda _, index: index > 0)

    lines_df = (
        metrics_files_df.withColumn("header", F.split("content", r"\r?\n", 2)[0])
        .select(
            "*", F.posexplode(text.lines(F.col("content"))).alias("line_no", "line")
        )
        .drop("content")
        .withColumn("model", F.substring_index("line", ",", 1))
        .where("line_no > 0 AND model != ''")
    )
    return first_row(lines_df, ["file_id", "model"], ["line_no"]).withColumns(
        {
            "names": split_metric_cells(F.col("header")),
            "cells": split_metric_cells(F.col("line")),
        }
    )


def _get_numeric_cell(name: Column | str) -> Column:
    cell = F.get("cells", F.array_position("names", name).cast("int") - 1)
    return text.cast_if_matches(cell, NUMBER_PATTERN, "double")


def parse_metric_values(results_df: DataFrame) -> DataFrame:
    """Return one row per file, ``model`` and metric ``name`` with a non-null ``number``."""
    return (
        _parse_model_lines(results_df.where(_file_name_matches("metrics_", ".csv")))
        .withColumn("name", F.explode(F.array_distinct("names")))
        .select(
            "file_id",
            "experiment_id",
            "model",
            "name",
            _get_numeric_cell(F.col("name")).alias("number"),
        )
        .where(F.isnotnull("number"))
    )


def settings(results_df: DataFrame) -> DataFrame:
    """Return one row per settings file and ``name``, keeping the last ``setting`` when a name is repeated."""
    lines_df = (
        results_df.where(_file_name_matches("config_", ".txt"))
        .select(
            "file_id",
            "experiment_id",
            F.posexplode(text.lines(F.col("content"))).alias("line_no", "line"),
        )
        .where(F.col("line").contains(SETTING_SEPARATOR))
    )
    parts = F.split("line", SETTING_SEPARATOR, 2)
    lines_df = lines_df.withColumns(
        {"name": F.get(parts, 0), "setting": F.get(parts, 1)}
    )
    return first_row(lines_df, ["file_id", "name"], [F.desc("line_no")]).drop(
        "line_no", "line"
    )


def catalog(results_df: DataFrame) -> DataFrame:
    """Union all metrics and settings into one long-format table, distinguished by the ``kind`` column."""
    metrics_df = parse_metric_values(results_df).withColumn("kind", F.lit("metric"))
    configs_df = settings(results_df).withColumns(
        {"kind": F.lit("config"), "model": F.lit("")}
    )
    entries_df = metrics_df.unionByName(configs_df, allowMissingColumns=True)
    return entries_df.select(
        "file_id", "experiment_id", "kind", "model", "name", "number", "setting"
    )


def _get_latest_metrics(results_df: DataFrame) -> DataFrame:
    latest_first = [F.desc("file_name"), F.desc("file_id")]
    latest_df = first_row(
        results_df.where(_file_name_matches("metrics_", ".csv")),
        ["experiment_id"],
        latest_first,
    )
    metric_columns = [_get_numeric_cell(name).alias(name.lower()) for name in METRICS]
    return _parse_model_lines(latest_df).select(*FILE_COLUMNS, "model", *metric_columns)


def _rank_models_per_file(models_df: DataFrame, *columns: str) -> DataFrame:
    """Rank the models within each file by R2 and flag the best one."""
    rank = row_number_within(["file_id"], [F.desc_nulls_last("r2"), "model"]).alias(
        "place"
    )
    return models_df.select(*columns, rank).withColumn("is_best", F.col("place") == 1)


def build_leaderboard(results_df: DataFrame) -> DataFrame:
    """Rank the models in each experiment's latest metrics file by R2."""
    return _rank_models_per_file(
        _get_latest_metrics(results_df),
        "experiment_id",
        "model",
        "file_name",
        "r2",
        "mae",
        "rmse",
    )


def build_file_rankings(results_df: DataFrame) -> DataFrame:
    """Rank the models by R2 within each text file and within each experiment's latest metrics file."""
    summaries_df = first_row(
        parse_summary_sections(results_df), ["file_id", "model"], ["section_no"]
    ).drop("section_no")
    metrics_df = _get_latest_metrics(results_df).withColumn("source", F.lit("metrics"))
    models_df = summaries_df.withColumn("source", F.lit("summary")).unionByName(
        metrics_df
    )
    return _rank_models_per_file(
        models_df,
        "experiment_id",
        "file_name",
        "model",
        "source",
        "r2",
        "mae",
        "mse",
        "rmse",
    )
