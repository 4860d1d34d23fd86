"""Analysis of prediction errors against reported outcomes, and derived features that target those errors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sundown.domain import CIRCUIT_ID, DURATION, PREDICTION, ROW_ID
from sundown.execution import run_concurrently, materialize
from sundown.functions.constants import (
    create_literal_df,
    map_lookup,
    quoted,
    explode_rows,
    sql_number,
)
from sundown.functions.errors import LARGE_ERROR_THRESHOLD
from sundown.functions.numeric import flag, pearson_correlation, strict_sum
from sundown.operators.columns import numeric_columns, require_columns, with_expressions
from sundown.operators.evaluation import bias_summary
from sundown.operators.predictions import ACTUAL, column_of, get_model_names
from sundown.operators.quantiles import QUARTILES, column_percentiles
from sundown.sources.files import JsonStateMixin
from sundown.sources.reports import format_value_lines

NUM_REPORTED_FEATURES = 10
NUM_QUARTILE_FEATURES = 3
# The absolute correlation above which features are derived, and the absolute bias (days) above which a bias term is added.
ERROR_CORRELATION_THRESHOLD = 0.1
BIAS_THRESHOLD = 5
BIAS_TERM = "bias_correction"
# The model name used for a ``prediction`` column without a model suffix.
DEFAULT_MODEL_NAME = "model"

RANGES_SCHEMA = "feature string, quartile string, lower_edge double, upper_edge double"
FINDINGS_SCHEMA = "section string, item string, metric string, value double"


class ErrorAnalysis:
    """Analyse prediction errors against numeric features, for rows with both an actual and a predicted duration.

    Results are computed lazily and cached. Each has at most a few rows per feature.
    """

    def __init__(
        self,
        feedback: DataFrame,
        target: str = DURATION,
        prediction: str = PREDICTION,
        threshold: float = LARGE_ERROR_THRESHOLD,
        features: Sequence[str] | None = None,
    ):
        require_columns(feedback, [CIRCUIT_ID, target, prediction], "the feedback")
        self.threshold = threshold
        self.features = list(
            features
            or numeric_columns(
                feedback, but=[ROW_ID, CIRCUIT_ID, DURATION, target, prediction]
            )
        )
        self.cases = feedback.dropna(subset=[target, prediction]).selectExpr(
            f"{quoted(target)} AS {ACTUAL}",
            f"{quoted(prediction)} AS {PREDICTION}",
            f"abs({quoted(prediction)} - {quoted(target)}) AS abs_error",
            *(f"DOUBLE({name}) AS {name}" for name in map(quoted, self.features)),
        )

    def _values(self, features: Sequence[str]) -> DataFrame:
        values = explode_rows(
            [(F.lit(name), F.col(quoted(name))) for name in features],
            "feature string, value double",
        )
        return self.cases.select("abs_error", values).dropna(subset="value")

    @cached_property
    def summary(self) -> Row:
        return bias_summary(self.cases, [], self.threshold).first()

    @property
    def bias_term(self) -> float | None:
        """Half the mean error, or None if the mean error is within ``BIAS_THRESHOLD`` of zero."""
        bias = self.summary.bias or 0.0
        return bias / 2 if abs(bias) > BIAS_THRESHOLD else None

    def correlations(self) -> DataFrame:
        """Return the features most correlated with absolute error: rank (``place``), ``n``, ``r`` and minimum (``lowest``)."""
        sort_order = F.round(F.abs("r"), 9).desc(), "feature"
        r = pearson_correlation(F.col("value"), F.col("abs_error"))
        return (
            self._values(self.features)
            .groupBy("feature")
            .agg(F.count("*").alias("n"), r.alias("r"), F.min("value").alias("lowest"))
            .where(F.isnotnull("r"))
            .orderBy(*sort_order)
            .limit(NUM_REPORTED_FEATURES)
            .select(
                "feature",
                F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
                "n",
                "r",
                "lowest",
            )
        )

    @cached_property
    def correlated(self) -> list[Row]:
        return sorted(self.correlations().collect(), key=lambda row: row.place)

    def by_quartile(self) -> DataFrame:
        """Return the mean absolute error per quartile of the top features, skipping those with duplicate bin edges."""
        top_features = [row.feature for row in self.correlated[:NUM_QUARTILE_FEATURES]]
        percentiles = column_percentiles(self.cases, top_features, (0, *QUARTILES, 100))
        edges = {
            name: values
            for name, values in percentiles.items()
            if len(set(values)) == len(values)
        }
        quartiles_df = create_literal_df(
            self.cases.sparkSession,
            (
                {
                    "feature": name,
                    "quartile": f"Q{quartile}",
                    "lower_edge": lower,
                    "upper_edge": upper,
                }
                for name, values in edges.items()
                for quartile, (lower, upper) in enumerate(pairwise(values), start=1)
            ),
            RANGES_SCHEMA,
        )
        feature_edges = map_lookup(F.col("feature"), edges, "string", "array<double>")
        bin_index = strict_sum(
            flag(F.get(feature_edges, i) < F.col("value")) for i in (1, 2, 3)
        )
        errors_df = (
            self._values(list(edges))
            .groupBy(
                "feature",
                F.concat(F.lit("Q"), (bin_index + 1).cast("string")).alias("quartile"),
            )
            .agg(F.count("*").alias("n"), F.avg("abs_error").alias("mean_abs_error"))
        )
        return quartiles_df.join(errors_df, ["feature", "quartile"], "left").fillna(
            0, "n"
        )

    @cached_property
    def findings(self) -> list[dict]:
        """All analysis results, as records with ``section``, ``item``, ``metric`` and ``value`` keys."""
        summary = self.summary
        summary_metrics = {
            "n": summary.n,
            "bias": summary.bias,
            "over": summary.over_predictions,
            "under": summary.under_predictions,
            "high_errors": summary.high_errors,
        }
        quartile_rows = sorted(self.by_quartile().collect())
        entries = [
            *(
                ("summary", "model", metric, value)
                for metric, value in summary_metrics.items()
            ),
            *(("correlation", row.feature, "r", row.r) for row in self.correlated),
            *(
                ("range", row.feature, row.quartile, row.mean_abs_error)
                for row in quartile_rows
            ),
        ]
        return [
            dict(zip(("section", "item", "metric", "value"), entry))
            for entry in entries
        ]

    def table(self) -> DataFrame:
        return create_literal_df(
            self.cases.sparkSession, self.findings, FINDINGS_SCHEMA
        )

    def report_sections(self) -> dict[str, list[str]]:
        titles = {
            "summary": "Error summary",
            "correlation": "Correlation with error",
            "range": "Mean error by range",
        }
        return {
            title: format_value_lines(
                {
                    f"{e['item']} {e['metric']}": e["value"]
                    for e in self.findings
                    if e["section"] == key
                }
            )
            for key, title in titles.items()
        }


@dataclass(frozen=True)
class ModelErrors:
    """One ``ErrorAnalysis`` per model, each based only on that model's predictions."""

    analyses: dict[str, ErrorAnalysis]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        target: str,
        features: Sequence[str],
        threshold: float = LARGE_ERROR_THRESHOLD,
    ) -> "ModelErrors":
        """Analyse all ``prediction_<model>`` columns concurrently, materializing the required columns once."""
        models = get_model_names(df)
        if not models:
            raise ValueError(f"There is no {column_of('<model>')} column to analyse")
        require_columns(df, [CIRCUIT_ID, target, *features], "the predictions")
        df = materialize(
            df.dropna(subset=target).select(
                CIRCUIT_ID, target, *features, *map(column_of, models)
            )
        )
        analyses = {
            name: ErrorAnalysis(df, target, column_of(name), threshold, features)
            for name in models
        }
        list(
            run_concurrently(
                df.sparkSession,
                [
                    partial(getattr, analysis, "findings")
                    for analysis in analyses.values()
                ],
            )
        )
        return cls(analyses)

    def table(self, spark: SparkSession) -> DataFrame:
        entries = []
        for name, analysis in self.analyses.items():
            bias_entry = {
                "section": "summary",
                "item": "model",
                "metric": BIAS_TERM,
                "value": analysis.bias_term,
            }
            entries += [
                {"model": name} | entry for entry in (*analysis.findings, bias_entry)
            ]
        return create_literal_df(spark, entries, f"model string, {FINDINGS_SCHEMA}")

    def report_sections(self) -> dict[str, list[str]]:
        sections = {}
        for name, analysis in self.analyses.items():
            model_sections = analysis.report_sections() | {
                "Bias term": format_value_lines({"days": analysis.bias_term})
            }
            sections |= {
                f"{title} of {name}": lines for title, lines in model_sections.items()
            }
        return sections


@dataclass(frozen=True)
class TargetedFeatures(JsonStateMixin):
    """Polynomial, interaction and log terms of error-correlated features, fitted once and reused for later months.

    Each field is keyed by model. Interaction terms only combine features from the same model's ``bases``.
    """

    bases: dict[str, list[str]]
    logged: dict[str, list[str]]
    bias_terms: dict[str, float | None]

    @classmethod
    def none(cls) -> "TargetedFeatures":
        return cls({}, {}, {})

    @classmethod
    def fit(cls, analyses: Mapping[str, ErrorAnalysis]) -> "TargetedFeatures":
        selected = {
            model: [
                row
                for row in analysis.correlated
                if abs(row.r) > ERROR_CORRELATION_THRESHOLD
            ]
            for model, analysis in analyses.items()
        }
        return cls(
            bases={
                model: [row.feature for row in rows] for model, rows in selected.items()
            },
            logged={
                model: [row.feature for row in rows if row.lowest > 0]
                for model, rows in selected.items()
            },
            bias_terms={
                model: analysis.bias_term for model, analysis in analyses.items()
            },
        )

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression for each derived feature."""
        derived = {}
        for model, base_features in self.bases.items():
            values = {name: f"DOUBLE({quoted(name)})" for name in base_features}
            for name, value in values.items():
                derived |= {
                    f"{name}_squared": f"{value} * {value}",
                    f"{name}_cubed": f"{value} * {value} * {value}",
                }
                derived |= {
                    f"{name}_x_{other}": f"{value} * {values[other]}"
                    for other in values
                    if other != name
                }
            derived |= {
                f"log_{name}": f"log1p({values[name]})" for name in self.logged[model]
            }
            if self.bias_terms[model] is not None:
                derived[f"{BIAS_TERM}_{model}"] = sql_number(self.bias_terms[model])
        return derived

    def transform(self, df: DataFrame) -> DataFrame:
        expressions = self.expressions()
        return with_expressions(df, expressions) if expressions else df
