"""Output tables with atomic writes and snapshot isolation for readers.

Each write goes to a new numbered folder and commits by writing a manifest of the table's current folders.
An interrupted write has no manifest and is ignored. Earlier folders are never modified or deleted, so a job
can read a table while writing its next version. Concurrent writers to the same table are not supported.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sundown.functions.constants import quoted
from sundown.session import CODEGEN_SETTINGS, default_settings
from sundown.sources import files

LOAD = "load"
MANIFEST_FILE = "_contents.json"
# Parquet's default buffer sizes per open file, in bytes.
PARQUET_BUFFER_SIZES = {
    "parquet.block.size": 128 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.dictionary.page.size": 1 << 20,
}


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table under ``path``, optionally partitioned by the ``partition`` column."""

    spark: SparkSession
    path: str
    partition: str | None = None

    @classmethod
    def within(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        partition: str | None = None,
    ) -> "StoredTable":
        return cls(
            spark, f"{files.resolve_output_folder(spark, output_dir)}/{name}", partition
        )

    def exists(self) -> bool:
        return self._contents() is not None

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect the result."""
        manifest = self._required_contents()
        schema, folders = StructType.fromJson(manifest["schema"]), manifest["folders"]
        if partitions is not None:
            partition_paths = {f"{self.partition}={value}" for value in partitions}
            folders = [
                folder
                for folder in folders
                if _get_partition_path(folder) in partition_paths
            ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*map(quoted, schema.names))

    def properties(self) -> dict:
        """Return the table properties stored in the manifest."""
        return self._required_contents()["properties"]

    def replace(self, df: DataFrame, properties: dict | None = None) -> None:
        self._write(df, _empty_manifest(properties))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. New columns are added to the table schema."""
        self._write(df, self._contents() or _empty_manifest(), replacing=True)

    def append(self, df: DataFrame) -> None:
        self._write(df, self._contents() or _empty_manifest())

    def unseen(self, df: DataFrame, join_key: str) -> DataFrame:
        """Return the rows of ``df`` whose join key is not yet in the table."""
        return (
            df.join(self.read().select(join_key).distinct(), join_key, "left_anti")
            if self.exists()
            else df
        )

    def _write(
        self, df: DataFrame, base_manifest: dict, replacing: bool = False
    ) -> None:
        load_dir = f"{LOAD}={max(self._loads(), default=0) + 1}"
        folder = f"{self.path}/{load_dir}"
        with default_settings(df.sparkSession, CODEGEN_SETTINGS):
            df.write.parquet(folder, partitionBy=self.partition)
        new_folders = (
            [f"{load_dir}/{name}" for name in files.list_subfolders(self.spark, folder)]
            if self.partition
            else [load_dir]
        )
        replaced_partitions = (
            set(map(_get_partition_path, new_folders)) if replacing else set()
        )
        retained_folders = [
            name
            for name in base_manifest["folders"]
            if _get_partition_path(name) not in replaced_partitions
        ]
        base_schema = StructType.fromJson(base_manifest["schema"])
        schema = StructType(
            [
                *base_schema,
                *(field for field in df.schema if field.name not in base_schema.names),
            ]
        )
        manifest = base_manifest | {
            "schema": schema.toNullable().jsonValue(),
            "folders": retained_folders + new_folders,
        }
        files.write_json(self.spark, f"{folder}/{MANIFEST_FILE}", manifest)

    def _loads(self) -> list[int]:
        name_parts = (
            name.partition("=") for name in files.list_subfolders(self.spark, self.path)
        )
        return sorted(
            int(load_id) for prefix, _, load_id in name_parts if prefix == LOAD
        )

    def _contents(self) -> dict | None:
        for load_id in reversed(self._loads()):
            if files.exists(
                self.spark,
                manifest_path := f"{self.path}/{LOAD}={load_id}/{MANIFEST_FILE}",
            ):
                return files.read_json(self.spark, manifest_path)
        return None

    def _required_contents(self) -> dict:
        if manifest := self._contents():
            return manifest
        raise FileNotFoundError(f"No completely written table in {self.path}")


def concurrent_writer_settings(num_partitions: int) -> dict[str, str]:
    """Return settings that let a task write partitions concurrently, unsorted, within one file's buffer budget."""
    buffer_settings = {
        name: str(size // num_partitions) for name, size in PARQUET_BUFFER_SIZES.items()
    }
    # Spark falls back to sorting as soon as the limit is reached, so allow one extra writer.
    return buffer_settings | {
        "spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)
    }


def _empty_manifest(properties: dict | None = None) -> dict:
    return {
        "schema": StructType().jsonValue(),
        "folders": [],
        "properties": properties or {},
    }


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
