"""Cluster execution helpers: checkpointing, caching, concurrent jobs and shipping code to executors."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sundown.session import CODEGEN_SETTINGS, default_settings
from sundown.sources.files import (
    resolve_output_folder,
    qualify_path,
    get_shared_folder,
    write_bytes,
)

CONCURRENT_JOBS = 8
PARTITIONS_PER_CORE = 3
PACKAGE_ARCHIVE = "sundown-for-tasks.zip"

_ship_package_lock = threading.Lock()

Result = TypeVar("Result")


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder. The result has no lineage and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    with default_settings(frame.sparkSession, CODEGEN_SETTINGS):
        return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame in columnar format until the context exits. Lost cache blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def get_job_concurrency(spark: SparkSession, num_partitions: int) -> int:
    """Return how many concurrent jobs, each caching ``num_partitions`` partitions, saturate the cores.

    Additional jobs would only compete for memory.
    """
    return min(
        CONCURRENT_JOBS,
        math.ceil(
            PARTITIONS_PER_CORE
            * spark.sparkContext.defaultParallelism
            / max(num_partitions, 1)
        ),
    )


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], Result]],
    max_workers: int = CONCURRENT_JOBS,
) -> Iterator[Result]:
    """Run callables that submit Spark jobs in a thread pool and yield their results in input order.

    The jobs inherit the caller's job group, so cancelling that group cancels them too.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        yield from pool.map(
            lambda task: task(),
            [inheritable_thread_target(spark)(task) for task in tasks],
        )
    finally:
        pool.shutdown(cancel_futures=True)


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so Python tasks can import it on executors where it isn't installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            name.endswith(PACKAGE_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        path = f"{resolve_output_folder(spark, None)}/{PACKAGE_ARCHIVE}"
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, path))
