"""Verify that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from datetime import date
from random import Random

import pytest

from sundown.plans import streams, streams_sql
from sundown.sources import schemas
from sundown.sources.stored import StoredTable
from sundown.sources.tables import stream_table
from sundown.streaming.live_tables import current_orders
from sundown.streaming.runner import STATE_STORE_SETTINGS
from tests import odd_tables
from tests.support import assert_same_rows, run_sql, write_table

SOURCES = {
    "stream_latest_orders": schemas.ORDER_SNAPSHOTS,
    "stream_monthly_counts": schemas.CIRCUIT_MASTER,
    "stream_error_monitor": schemas.FEEDBACK_ROWS,
    "stream_circuit_scoring": schemas.CIRCUIT_MASTER,
}


@pytest.mark.parametrize("name", SOURCES)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, name):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    table = SOURCES[name]
    rows = getattr(odd_tables, table.name)(Random(5))
    Random(5).shuffle(rows)
    write_table(data_dir, schemas.SAVED_MODELS, odd_tables.saved_models(Random(5)))

    def run_stream():
        return getattr(streams, name)(spark, str(data_dir), str(output_dir))

    write_table(data_dir, table, rows[:150])
    run_stream()
    write_table(data_dir, table, rows[150:-4])
    os.utime(data_dir / f"{table.name}.parquet" / "part-1.parquet", (1e9, 1e9))
    run_stream()
    # Delete the commit file to simulate a failure after the output was written, forcing a replay of the batch.
    for commit_file in list(output_dir.glob("*/checkpoint/commits/*1*")):
        commit_file.unlink()
    write_table(data_dir, table, rows[-4:])
    run_stream()

    assert_same_rows(
        run_stream(), run_sql(data_dir, getattr(streams_sql, name.upper()))
    )
    assert not spark.streams.active and not any(
        spark.conf.get(setting, None) for setting in STATE_STORE_SETTINGS
    )


def test_order_batches_are_appended_until_compaction(spark, tmp_path):
    def process_batch(order_ids: range, day: int) -> tuple[int, int]:
        rows = (
            {"disco_ord_num": f"D{order_id}", "report_date": date(2024, 1, day)}
            for order_id in order_ids
        )
        write_table(tmp_path, schemas.ORDER_SNAPSHOTS, rows)
        snapshots_df = stream_table(spark, str(tmp_path), schemas.ORDER_SNAPSHOTS)
        current = current_orders(snapshots_df, f"{tmp_path}/out", compact_every=3)
        assert current.count() == 2000
        return (
            StoredTable(spark, f"{tmp_path}/out/table").read().count(),
            current.where("day(report_date) = 9").count(),
        )

    assert process_batch(range(2000), 5) == (2000, 0)
    assert process_batch(range(100), 9) == (2100, 100)
    assert process_batch(range(100), 1) == (2000, 100)
