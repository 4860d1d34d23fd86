"""Run streaming queries until they have caught up, using a state store suited to large state."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sundown.session import default_settings, is_local

# State grows with the number of circuits, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> None:
    """Process all new data since the checkpoint and return, or run indefinitely if ``trigger_interval`` is set."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # Each shuffle partition opens its own state store, and Spark's default of 200 is meant for a cluster.
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    with default_settings(spark, STATE_STORE_SETTINGS | shuffle_settings):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
