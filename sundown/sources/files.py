"""Helpers for output folders and small files on any Hadoop-compatible file system. They never overwrite or delete."""

import json
import tempfile
import uuid
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sundown.session import is_local

# Written last when saving fitted state, so it also serves as the folder's completion marker.
STATE_FILE = "state.json"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, ``spark.checkpoint.dir``.

    If it is not set, only a local-mode session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sundown-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path for this run under the shared folder."""
    return (
        output
        or f"{get_shared_folder(spark)}/sundown/{utc_timestamp()}_{uuid.uuid4().hex[:8]}"
    )


def new_state_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a new path ``<output>/<name>/<timestamp>``, so reruns preserve the fitted state of earlier runs."""
    return f"{resolve_output_folder(spark, output)}/{name}/{utc_timestamp()}"


def find_latest_state_folder(spark: SparkSession, output: str, name: str) -> str | None:
    """Return the latest fully written state folder under ``<output>/<name>``, if any."""
    return find_latest_complete_folder(spark, f"{output}/{name}", STATE_FILE)


def utc_timestamp() -> str:
    """Return a sortable UTC timestamp for file names, with microsecond precision to distinguish quick reruns."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def find_latest_complete_folder(
    spark: SparkSession, folder: str, marker: str
) -> str | None:
    """Return the latest timestamped subfolder containing ``marker``, the file written last to signal completion."""
    candidates = (
        f"{folder}/{name}" for name in reversed(list_subfolders(spark, folder))
    )
    return next(
        (path for path in candidates if exists(spark, f"{path}/{marker}")), None
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: object) -> None:
    write_text(spark, path, json.dumps(value, indent=1))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def write_state(spark: SparkSession, folder: str, state: object) -> None:
    write_json(spark, f"{folder}/{STATE_FILE}", state)


def read_state(spark: SparkSession, folder: str):
    return read_json(spark, f"{folder}/{STATE_FILE}")


def write_csv(df: DataFrame, path_prefix: str, folder_per: str | None = None) -> str:
    """Write CSV with a header to the new folder ``<path_prefix>_<timestamp>.csv`` and return its path.

    ``folder_per`` is an optional partition column. Spark sizes the files through a rebalance hint, so a small
    output is a single file and a large one is not forced through a single task.
    """
    path = f"{path_prefix}_{utc_timestamp()}.csv"
    partition_columns = [folder_per] if folder_per else []
    writer = df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


class JsonStateMixin:
    """Mixin that saves and loads a dataclass of JSON-serializable fields as a JSON file."""

    def save(self, spark: SparkSession, folder: str) -> None:
        write_state(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**read_state(spark, folder))
