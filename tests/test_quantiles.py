"""Tests comparing distributed order statistics with in-memory NumPy and pandas references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sundown.operators import quantiles
from sundown.operators.binning import DistanceBuckets, QuintileTiers
from sundown.operators.features import DISTANCE
from sundown.operators.quantiles import SortedSeries, column_percentiles, group_medians
from sundown.plans import evaluation, profiles
from sundown.plans.inputs_sql import CIRCUITS_CTE, PREDICTIONS_CTE
from tests.support import sql_frame

PERCENTILES = (0, 1, 20, 25, 50, 75, 99, 100)


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    rng, size = np.random.default_rng(0), 5001
    return pd.DataFrame(
        {
            "long_tails": rng.standard_cauchy(size),
            "one_hot_value": np.where(
                rng.random(size) < 0.34, 2.5, rng.normal(2.5, 1, size)
            ),
            "crowded": 1e9 + rng.integers(0, 3000, size) * np.spacing(1e9),
            "any_magnitude": rng.choice([-1, 0, 1], size)
            * 10.0 ** rng.uniform(-320, 308, size),
            "mostly_null": np.where(rng.random(size) < 0.999, np.nan, rng.random(size)),
            "constant": -0.1,
        }
    )


@pytest.mark.parametrize("cells_per_pass", [quantiles.CELLS_PER_PASS, 256])
def test_percentiles_are_exact_for_any_distribution(
    spark, awkward, monkeypatch, cells_per_pass
):
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", cells_per_pass)
    df = (
        spark.createDataFrame(awkward)
        .replace(np.nan, None)
        .withColumn("absent", F.lit(None).cast("double"))
    )
    result = column_percentiles(df, df.columns, PERCENTILES)
    assert list(result) == list(awkward)
    for name, values in awkward.items():
        assert result[name] == pytest.approx(
            np.nanpercentile(values, PERCENTILES), rel=1e-12, abs=0
        )
    assert result["crowded"][4] == awkward["crowded"].median()


def test_bigint_values_keep_full_precision(spark):
    values = [-(2**63), -5, 0, *range(2**62, 2**62 + 50), 2**63 - 1]
    series = SortedSeries.of_columns(
        spark.createDataFrame([(value,) for value in values], "id bigint"), ["id"]
    )
    assert list(series.values_at({"id": range(len(values))}).values()) == values


def test_group_medians_are_correct_across_range_partitions(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pdf = awkward.assign(
        group=np.where(np.arange(len(awkward)) % 3, -1, np.arange(len(awkward)) % 700)
    )
    medians_df = group_medians(session.createDataFrame(pdf), ["group"], "one_hot_value")
    assert dict(medians_df.collect()) == pytest.approx(
        pdf.groupby("group")["one_hot_value"].median().to_dict()
    )


@pytest.mark.parametrize(
    ("known", "unknown"), [(1, 0), (1, 3), (40, 0), (41, 5), (40, 6), (40, 60)]
)
def test_distance_bucket_edges_use_median_imputed_values(spark, known, unknown):
    distances = np.random.default_rng(known).random(known)
    imputed = [*distances, *[np.median(distances)] * unknown]
    edges = np.percentile(imputed, [0, 20, 40, 60, 80, 100])
    edges = edges if len(set(edges)) == 6 else np.linspace(edges[0], edges[-1], 6)
    rows = [(value,) for value in distances.tolist() + [None] * unknown]
    assert DistanceBuckets.fit(
        spark.createDataFrame(rows, f"{DISTANCE} double")
    ).edges == pytest.approx(edges[1:-1])


def test_quintile_tiers_deduplicate_edges_and_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(value, 7) for value in (0, 0, 0, 0, 0, 1, 2, 3)], "speed bigint, fixed bigint"
    )
    QuintileTiers.fit(df, df.columns).save(spark, str(tmp_path))
    assert QuintileTiers.load(spark, str(tmp_path)).edges == {"speed": [0, 0.2, 1.6]}


def assert_close_in_rank(
    estimates: pd.DataFrame, values: pd.Series, rank_error: float
) -> None:
    values = values.dropna()
    estimates = estimates.sort_values("percent")
    assert (
        estimates.n == len(values)
    ).all() and estimates.estimate.is_monotonic_increasing
    for quantile, estimate in zip(estimates.percent / 100, estimates.estimate):
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_feature_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    circuits = sql_frame(
        data_dir,
        f"WITH {CIRCUITS_CTE} SELECT {', '.join(profiles.CIRCUIT_NUMERIC_COLUMNS)} FROM circuits",
    )
    result = profiles.approx_feature_quantiles(spark, data_dir).toPandas()
    assert len(result) == 13 * 7
    for feature, estimates in result.groupby("feature"):
        assert_close_in_rank(estimates, circuits[feature], 0.001)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_error_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {PREDICTIONS_CTE} SELECT run_ts, model, abs(prediction - actual) AS miss FROM predictions"
    abs_errors = sql_frame(data_dir, sql).dropna().groupby(["run_ts", "model"]).miss
    result = evaluation.approx_error_percentiles(spark, data_dir).toPandas()
    assert len(result) == 5 * abs_errors.ngroups
    for key, estimates in result.groupby(["run_ts", "model"]):
        assert_close_in_rank(estimates, abs_errors.get_group(key), 0.005)


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_approx_category_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    circuits = sql_frame(data_dir, f"WITH {CIRCUITS_CTE} SELECT * FROM circuits")
    exact_counts = {
        str(period): group.nunique()
        for period, group in [("all", circuits), *circuits.groupby("prod_yr_mth")]
    }
    result = profiles.approx_category_cardinality(spark, data_dir).collect()
    assert len(result) == 40 * len(exact_counts)
    for column, period, estimate, is_high in result:
        expected = exact_counts[period][column]
        assert abs(estimate - expected) <= (
            max(1, 0.05 * expected) if expected else 0
        ) and is_high == (estimate > 10)
