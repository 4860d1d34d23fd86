"""Read and write result folders, which have one subfolder per experiment, named by experiment ID.

Tasks list, read and write the files directly through PyArrow file systems. Spark's readers skip empty files, which
matter here because an empty latest file supersedes older ones, and Spark's writers cannot set output file names.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.operators.ranking import first_row
from sundown.sources import files

SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]*\z"
RESULT_FILE_NAME_PATTERN = r"\.txt\z|\Ametrics_.*\.csv\z"


def write_result_folder(results_df: DataFrame, folder: str) -> None:
    """Write a table of result files to a new folder, skipping unsafe file names to prevent path traversal.

    For duplicate names within an experiment, the highest ``file_id`` is written. Null content produces an empty file.
    """
    spark = results_df.sparkSession
    files.make_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for row in batch.to_pylist():
                file_system.create_dir(
                    experiment_dir := f"{root}/{row['experiment_id']}"
                )
                with file_system.open_output_stream(
                    f"{experiment_dir}/{row['file_name']}", compression=None
                ) as stream:
                    stream.write((row["content"] or "").encode())
            yield batch.select(["file_id"])

    safe_df = results_df.where(F.col("file_name").rlike(SAFE_FILE_NAME_PATTERN))
    written_df = first_row(
        safe_df, ["experiment_id", "file_name"], [F.desc("file_id")]
    ).mapInArrow(write_files, "file_id bigint")
    written_df.write.format("noop").mode("append").save()


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's text and metrics files into the result table schema, ignoring all other files."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no results folder {folder}")
    folder_uri = files.qualify_path(spark, folder)

    def list_entries(folders_df: DataFrame, file_type: FileType) -> DataFrame:
        def list_child_paths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(folder_uri)
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                entries = (
                    entry
                    for entry in file_system.get_file_info(FileSelector(root + path))
                    if entry.type == file_type
                )
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            [f"{path}/{entry.base_name}" for entry in entries],
                            pa.string(),
                        )
                    }
                )

        paths_df = folders_df.mapInArrow(list_child_paths, "path string").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        return paths_df.selectExpr(
            "path", "try_cast(split_part(path, '/', 2) AS bigint) AS experiment_id"
        )

    @F.arrow_udf("string")
    def read_content(paths: pa.Array) -> pa.Array:
        (file_system, root), texts = FileSystem.from_uri(folder_uri), []
        for path in paths.to_pylist():
            with file_system.open_input_file(root + path) as stream:
                texts.append(stream.readall().decode(errors="replace"))
        return pa.array(texts, pa.string())

    experiments_df = list_entries(
        spark.sql("SELECT '' AS path"), FileType.Directory
    ).dropna()
    file_name = F.substring_index("path", "/", -1)
    files_df = list_entries(experiments_df, FileType.File).where(
        file_name.rlike(SAFE_FILE_NAME_PATTERN)
        & file_name.rlike(RESULT_FILE_NAME_PATTERN)
    )
    results_df = files_df.select(
        F.xxhash64("path"), "experiment_id", file_name, read_content("path")
    )
    return materialize(
        results_df.toDF("file_id", "experiment_id", "file_name", "content")
    )
