"""Tests that deduplication sorts and shuffles only rows with duplicate keys."""

import pytest
from pyspark.sql import functions as F

from sundown.domain import CIRCUIT_KEY
from sundown.operators import ranking
from sundown.plans import extracts, profiles, profiles_sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def fewest_copies_sorted(monkeypatch) -> list[int]:
    """Record the minimum row count per key in the input to each deduplication sort."""
    min_counts = []
    original_first_row = ranking.first_row

    def first_row_spy(df, keys, order):
        assert keys == CIRCUIT_KEY
        min_counts.append(df.groupBy(*keys).count().groupBy().min("count").first()[0])
        return original_first_row(df, keys, order)

    monkeypatch.setattr(ranking, "first_row", first_row_spy)
    return min_counts


def test_landing_sorts_only_duplicate_circuits(
    spark, small, tmp_path, fewest_copies_sorted
):
    extracts.warehouse_landing(spark, small, str(tmp_path))
    assert fewest_copies_sorted == [2]


@pytest.mark.parametrize("most_repeated", [0, 10])
def test_deduplicate_keeps_one_row_per_key_regardless_of_threshold(
    spark, monkeypatch, most_repeated
):
    monkeypatch.setattr(ranking, "MOST_REPEATED_KEYS", most_repeated)
    # The last two keys differ but have the same hash.
    rows = [(1, 1), (1, 1), (1, 2), (None, None), (None, None), (7, None), (None, 7)]
    deduplicated = ranking.deduplicate_by_key(
        spark.createDataFrame(rows, "a int, b int"), ["a", "b"]
    ).collect()
    assert len(deduplicated) == 5 and set(deduplicated) == set(rows)


def test_category_profile_sorts_only_duplicate_circuits(
    spark, small, fewest_copies_sorted
):
    profiles.category_profile(spark, small)
    assert fewest_copies_sorted == [2]


def test_training_set_sorts_only_duplicate_circuits(
    spark, small, tmp_path, fewest_copies_sorted
):
    extracts.training_set_append(spark, small, str(tmp_path))
    assert fewest_copies_sorted == [2]


def test_training_extract_sorts_only_duplicate_circuits(
    spark, small, tmp_path, fewest_copies_sorted
):
    extracts.training_extract(spark, small, str(tmp_path))
    assert fewest_copies_sorted == [2]


def test_category_profile_bounds_partition_size_when_counting_and_sorting(
    spark, small, monkeypatch
):
    max_size_ratios = []
    original_in_parts = ranking._in_parts

    def repartition_spy(df, keys, row_count, rows_per_partition):
        partitioned_df = original_in_parts(df, keys, row_count, rows_per_partition)
        sizes_df = (
            partitioned_df.select(F.spark_partition_id().alias("at"))
            .groupBy("at")
            .count()
        )
        max_size_ratios.append(
            sizes_df.agg(F.max("count")).first()[0] / rows_per_partition
        )
        return partitioned_df

    monkeypatch.setattr(ranking, "_in_parts", repartition_spy)
    monkeypatch.setattr(ranking, "MOST_COUNTED_KEYS", 500)
    monkeypatch.setattr(ranking, "MOST_SORTED_ROWS", 40)
    assert_same_rows(
        profiles.category_profile(spark, small),
        run_sql(small, profiles_sql.CATEGORY_PROFILE),
    )
    assert len(max_size_ratios) == 2 and max(max_size_ratios) < 2
