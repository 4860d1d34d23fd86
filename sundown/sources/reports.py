"""Human-readable text reports written by jobs. The ``results`` module parses their metrics and settings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from sundown.sources.files import utc_timestamp, write_text
from sundown.sources.results import METRICS, SETTING_SEPARATOR

Metrics = Mapping[str, Mapping[str, float | None]]


def shown(value: object) -> str:
    if isinstance(value, list | tuple):
        return ", ".join(map(shown, value))
    if isinstance(value, Mapping):
        return ", ".join(f"{name}={shown(item)}" for name, item in value.items())
    return (
        "n/a"
        if value is None
        else f"{value:.4f}" if isinstance(value, float) else str(value)
    )


def format_value_lines(values: Mapping[object, object]) -> list[str]:
    return [
        f"{name}{SETTING_SEPARATOR}{shown(value)}" for name, value in values.items()
    ]


def format_metric_lines(metrics: Metrics) -> list[str]:
    """Format the metrics as one section per model, each with an underlined heading."""
    lines = []
    for model, model_metrics in metrics.items():
        lines += ["", f"{model}:", "-" * (len(model) + 1)]
        lines += format_value_lines(
            {name: model_metrics[name.lower()] for name in METRICS}
        )
    return lines


def write_report(
    spark: SparkSession, path_prefix: str, sections: Mapping[str, Iterable[str]]
) -> str:
    """Write titled sections to a new ``<path_prefix>_<timestamp>.txt`` file and return its path."""
    path = f"{path_prefix}_{utc_timestamp()}.txt"
    paragraphs = [
        "\n".join([f"=== {title} ===", *(list(lines) or ["none"])])
        for title, lines in sections.items()
    ]
    write_text(spark, path, "\n\n".join(paragraphs) + "\n")
    return path


def write_run_record(
    spark: SparkSession, folder: str, metrics: Metrics, settings: Mapping[str, object]
) -> None:
    """Write a run's metrics and settings to a folder, for use by leaderboards and the experiment catalog."""
    rows = [["", *METRICS]]
    for model, model_metrics in metrics.items():
        values = (model_metrics[name.lower()] for name in METRICS)
        rows.append(
            [model, *("" if value is None else repr(value) for value in values)]
        )
    write_text(
        spark,
        f"{folder}/metrics_{utc_timestamp()}.csv",
        "".join(",".join(row) + "\n" for row in rows),
    )
    write_report(spark, f"{folder}/config", {"Settings": format_value_lines(settings)})
