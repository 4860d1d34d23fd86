"""Queries over the feedback files that field teams upload."""

from pyspark.sql import DataFrame, SparkSession

from sundown.execution import materialize
from sundown.sources import uploads
from sundown.sources.files import resolve_output_folder
from sundown.sources.schemas import UPLOAD_FILES
from sundown.sources.stored import StoredTable
from sundown.sources.tables import read_table


def _read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_FILES)


def upload_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each upload's format, required columns and lines, and save rejected files with the rejection reason."""
    files = _read_upload_files(spark, data_dir)
    StoredTable.within(spark, output, "rejected_uploads").replace(
        uploads.get_rejected_files(files)
    )
    return uploads.validate(files).drop("file_name")


def upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new uploads into one typed table, and quarantine records that cannot be parsed."""
    folder = resolve_output_folder(spark, output)
    target_table, quarantine_table = (
        StoredTable.within(spark, folder, name)
        for name in ("upload_rows", "upload_quarantine")
    )
    new_files = target_table.unseen(_read_upload_files(spark, data_dir), "file_id")
    lines = materialize(uploads.parse_lines(new_files))
    # Write the quarantine table first, so any file present in the target table has been fully processed.
    quarantine_table.append(
        quarantine_table.unseen(
            uploads.get_quarantined_records(new_files, lines), "file_id"
        )
    )
    target_table.append(uploads.to_typed_rows(lines))
    return target_table.read()
