"""Verify that samples have exact sizes, are uniform, and are independent of partitioning and row order."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sundown.domain import TRAINING_MONTHS
from sundown.jobs.training import Examples, Settings, sample_by_month
from sundown.operators.sampling import (
    MonthlySample,
    consecutive_folds,
    quintile_stratum,
    random_folds,
    random_number,
    stratified_sample_flag,
)
from sundown.plans import inputs, preparation, preparation_sql
from sundown.sources.schemas import FEEDBACK_ROWS
from sundown.sources.stored import StoredTable
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_monthly_sample_fills_every_quota_exactly(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = preparation.balanced_monthly_sample(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df.drop("sampled"),
        run_sql(data_dir, preparation_sql.MONTHLY_SAMPLE_QUOTAS),
    )
    pdf = result_df.toPandas()
    strata = pdf.groupby(["prod_yr_mth", "stratum"])
    assert (strata.sampled.sum() == strata.quota.first()).all()
    assert pdf.sampled.all() == (tables == "odd")

    stored_df = StoredTable.within(spark, str(tmp_path), "monthly_sample").read()
    assert stored_df.columns == FEEDBACK_ROWS.columns
    assert sorted(stored_df.select("row_id").toPandas().row_id) == sorted(
        pdf[pdf.sampled].row_id
    )
    assert (
        "202301: with_order=" in next(tmp_path.glob("sample_summary_*.txt")).read_text()
    )


def test_large_warehouse_months_are_downsampled_and_all_sampled_rows_are_fetched(
    spark, medium
):
    sample = sample_by_month(
        Examples.from_warehouse(inputs.extracts(spark, medium)), Settings()
    )
    months = (
        sample.labels.withColumn("sampled", sample.sampled)
        .toPandas()
        .groupby("prod_yr_mth")
        .sampled
    )
    is_large = months.size() > 2000
    assert (
        is_large.any()
        and months.sum()[is_large].between(1996, 2000).all()
        and months.all()[~is_large].all()
    )
    assert_same_rows(
        sample.rows.select(*sample.labels.columns), sample.labels.where(sample.sampled)
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_split_holds_out_20_percent_of_each_stratum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = preparation.stratified_split(spark, data_dir)
    assert_same_rows(
        result_df.drop("is_test"), run_sql(data_dir, preparation_sql.DURATION_STRATA)
    )
    strata = result_df.toPandas().groupby("stratum").is_test
    assert ((strata.sum() - strata.size() / 5).abs() < 1).all()


def test_sample_depends_on_seed_not_partitioning_or_order(spark):
    input_df = spark.range(20_000)

    def get_sampled_ids(df, seed):
        return {
            row.id
            for row in df.where(stratified_sample_flag(df, ["id"], seed=seed)).collect()
        }

    sampled_ids = get_sampled_ids(input_df, 42)
    assert len(sampled_ids) == 4000 and sampled_ids == get_sampled_ids(
        input_df.repartition(3).orderBy(F.desc("id")), 42
    )
    assert 700 < len(sampled_ids & get_sampled_ids(input_df, 43)) < 900


def test_sampling_is_uniform_across_key_ranges(spark):
    random_pdf = (
        spark.range(20_000)
        .select(*(random_number(["id"], seed, "test") for seed in range(200)))
        .toPandas()
    )
    decile_counts = np.array(
        [
            np.bincount(np.argsort(column)[:4000] // 2000)
            for column in random_pdf.to_numpy().T
        ]
    )
    # For a uniform 20% sample, this statistic follows a chi-squared distribution with 9 degrees of freedom.
    chi_squared = ((decile_counts - 400) ** 2 / (400 * 0.8)).sum(axis=1)
    assert chi_squared.mean() == pytest.approx(9, abs=1) and chi_squared.max() < 35


@pytest.mark.parametrize(
    ("size", "lengths"), [(13, [3, 3, 3, 2, 2]), (10, [2] * 5), (2, [1, 1]), (0, [])]
)
def test_fold_sizes_are_balanced(spark, size, lengths):
    df = spark.range(size)
    expected = [
        fold for fold, length in enumerate(lengths, start=1) for _ in range(length)
    ]
    assert [
        row[0] for row in df.select(consecutive_folds(df, F.col("id"))).collect()
    ] == expected
    assert (
        sorted(row[0] for row in df.select(random_folds(df, ["id"])).collect())
        == expected
    )


def test_errors_name_missing_or_all_null_columns(spark):
    df = spark.range(3).withColumn("days", F.lit(None).cast("int"))
    with pytest.raises(ValueError, match="prod_yr_mth, disco_ord_num, disco_duration"):
        MonthlySample.of(df, ["id"], TRAINING_MONTHS)
    with pytest.raises(ValueError, match="missing.*weeks"):
        quintile_stratum(df, "weeks")
    with pytest.raises(ValueError, match="usable value.*days"):
        quintile_stratum(df, "days")
