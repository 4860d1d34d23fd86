"""Tests that landing writes wide rows without a shuffle and preserves edge-case rows."""

import pytest

from sundown.plans import extracts
from sundown.sources.schemas import CIRCUIT_MASTER
from sundown.sources.stored import (
    PARQUET_BUFFER_SIZES,
    StoredTable,
    concurrent_writer_settings,
)
from tests.support import write_table

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def writes(spark, monkeypatch) -> list[tuple[bool, int]]:
    """Record whether each write shuffles by month, along with its per-task concurrent writer limit."""
    calls = []
    replace_partitions = StoredTable.replace_partitions

    def spy_replace_partitions(table, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        calls.append(
            (
                "Exchange hashpartitioning(prod_yr_mth" in plan,
                int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)),
            )
        )
        replace_partitions(table, df)

    monkeypatch.setattr(StoredTable, "replace_partitions", spy_replace_partitions)
    return calls


@pytest.mark.parametrize(("open_months", "write"), [(3, (False, 4)), (2, (True, 0))])
def test_shuffles_only_when_month_count_exceeds_limit(
    spark, tmp_path, monkeypatch, writes, open_months, write
):
    monkeypatch.setattr(extracts, "MOST_OPEN_MONTHS", open_months)
    duplicate_rows = [
        ("A", 202301, "n1  ", 1.5),
        (None, 202301, "n1", 2.0),
        ("A", None, " ", 4.0),
    ]
    for rows in (
        duplicate_rows,
        [*duplicate_rows, ("B", 202301, "N1", None), ("", 202302, None, float("nan"))],
    ):
        columns = "cir_id", "prod_yr_mth", "nasp_id", "total_rev"
        write_table(tmp_path, CIRCUIT_MASTER, [dict(zip(columns, row)) for row in rows])
    result = extracts.warehouse_landing(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert set(result) == {
        (202301, 5, 3, 2, 3.5),
        (202302, 1, 1, 0, None),
        (None, 2, None, None, None),
    }
    landed_df = StoredTable.within(
        spark, str(tmp_path / "out"), CIRCUIT_MASTER.name
    ).read()
    assert landed_df.where("prod_yr_mth IS NULL").select(
        "cir_id", "nasp_id"
    ).collect() == [("A", "")]
    assert (
        writes == [write] and spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    )


@pytest.mark.parametrize("months", [1, 12, extracts.MOST_OPEN_MONTHS])
def test_concurrent_writers_stay_within_single_writer_buffer_budget(months):
    assert all(
        months * int(concurrent_writer_settings(months)[key]) <= size
        for key, size in PARQUET_BUFFER_SIZES.items()
    )


def test_empty_table_lands_no_partitions(spark, tmp_path):
    write_table(tmp_path, CIRCUIT_MASTER, [])
    assert (
        extracts.warehouse_landing(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        == []
    )
