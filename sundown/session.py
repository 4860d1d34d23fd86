"""Spark settings tuned for this workload. The library runs in any session and restores any settings it changes."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whole-stage codegen on wide rows generates methods too large to JIT-compile, which roughly halves their speed.
CODEGEN_SETTINGS = {"spark.sql.codegen.maxFields": "24"}

SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression dominates planning time for wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_session_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("sundown").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings not already set on the session, and unset them when the last thread exits the context."""
    with _lock:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _session_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _session_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _session_ref_counts[spark, key] -= 1
                if not _session_ref_counts[spark, key]:
                    del _session_ref_counts[spark, key]
                    spark.conf.unset(key)
