"""Test that results are unchanged by repeated shuffle file loss, as happens when executors are lost."""

import threading
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from sundown.llm import queries


def simulate_shuffle_file_loss(spark) -> None:
    sc = spark._jsc.sc()
    sc.dagScheduler().workerRemoved(
        "worker", sc.env().blockManager().blockManagerId().host(), "test"
    )


@contextmanager
def repeated_losses(spark) -> Iterator[None]:
    """Simulate repeated shuffle file loss, with exponential backoff so jobs still finish on slow machines."""
    stop_event = threading.Event()

    def inject_failures() -> None:
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            simulate_shuffle_file_loss(spark)
            delay_seconds *= 1.2

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def test_shuffle_file_loss_triggers_recomputation(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        read_count.add(1)
        return batches

    shuffled_df = (
        spark.range(0, 10, 1, 1).mapInArrow(count_reads, "id long").repartition(2, "id")
    )
    assert shuffled_df.collect() == shuffled_df.collect() and read_count.value == 1
    simulate_shuffle_file_loss(spark)
    assert len(shuffled_df.collect()) == 10 and read_count.value == 2


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.secret_spans,
        queries.deduplicated_lines,
        queries.packed_sequences,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, tiny, query):
    expected = Counter(query(spark, tiny).collect())
    with repeated_losses(spark):
        assert Counter(query(spark, tiny).collect()) == expected
