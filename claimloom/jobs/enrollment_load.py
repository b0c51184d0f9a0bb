"""Ingestion of enrollment files into the year-partitioned Bronze table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, explode, expr, when

from claimloom.operators.joins import join_lookup
from claimloom.schemas import ENROLLMENT_FIELDS
from claimloom.session import stored
from claimloom.sources import files
from claimloom.sources.enrollment import (
    accepted_rows,
    audit_files,
    bronze_enrollment_writer,
    read_bronze_enrollment,
    read_enrollment_with_source_file,
    register_bronze_enrollment,
    rejected_lines,
)
from claimloom.sources.swaps import (
    FILE,
    collect_source_files,
    complete_pending_swaps,
    swap_files,
)

log = logging.getLogger(__name__)


def rejects_folder(bronze: str) -> str:
    """Return the directory where each load appends audit rows for rejected or partially loaded files."""
    return f"{bronze}/_rejects/files"


def rejected_lines_folder(bronze: str) -> str:
    """Return the directory where each load appends rejected lines from accepted files."""
    return f"{bronze}/_rejects/lines"


def _report_rejects(lines: DataFrame, bronze: str, temp_dir: str) -> None:
    audit_failures = stored(
        audit_files(lines, "file_name").filter("NOT is_accepted OR bad_lines > 0"),
        temp_dir,
    )
    is_accepted = col("is_accepted")
    rejected_file_count, bad_line_count = audit_failures.agg(
        count_if(~is_accepted), F.sum(when(is_accepted, col("bad_lines")))
    ).first()
    if bad_line_count:
        files.with_isolated_append(rejected_lines(lines).write).json(
            rejected_lines_folder(bronze)
        )
    if rejected_file_count or bad_line_count:
        files.with_isolated_append(audit_failures.write).json(rejects_folder(bronze))
        log.warning(
            "Refused %d files and %d further lines; see %s/_rejects",
            rejected_file_count,
            bad_line_count or 0,
            bronze,
        )


def _content_checksum() -> Column:
    """Return an order-independent aggregate checksum of enrollment rows, including duplicates."""
    row_hash = f"xxhash64(file_year, to_json(array({', '.join(ENROLLMENT_FIELDS)})))"
    return expr(f"sum(CAST({row_hash} AS decimal(38,0)))").alias("contents")


def _find_changed_files(
    incoming: DataFrame, bronze: str, temp_dir: str
) -> tuple[list[str], DataFrame]:
    """Return the Bronze files to replace and the rows to write, based on which source files are new or changed."""
    spark = incoming.sparkSession
    existing_by_file = read_enrollment_with_source_file(spark, bronze).groupBy(
        "file_id"
    )
    existing_checksums = stored(
        existing_by_file.agg(_content_checksum(), collect_set(FILE).alias("files")),
        temp_dir,
    )
    incoming_checksums = incoming.groupBy("file_id").agg(_content_checksum())
    changed_ids = stored(
        incoming_checksums.join(
            existing_checksums, ["file_id", "contents"], "left_anti"
        ).select("file_id"),
        temp_dir,
    )
    rows_to_write = join_lookup(incoming, changed_ids, ["file_id"], "left_semi")
    files_to_replace = collect_source_files(
        existing_checksums.join(changed_ids, "file_id").select(
            explode("files").alias(FILE)
        )
    )
    if files_to_replace:
        log.warning(
            "Some files have changed since they were loaded; their rows in %s are replaced",
            bronze,
        )
        existing_rows = read_bronze_enrollment(spark, bronze, files_to_replace)
        rows_to_write = rows_to_write.union(
            join_lookup(existing_rows, changed_ids, ["file_id"], "left_anti")
        )
    return files_to_replace, rows_to_write


def load_enrollment(lines: DataFrame, bronze: str, table_name: str) -> DataFrame:
    """Load the valid lines of the source files into Bronze and return the registered table.

    Reloading an unchanged file adds no rows. A changed file's rows replace those previously loaded from it,
    unless it has no valid lines. Rejected files and lines are reported under ``_rejects``.
    """
    spark = lines.sparkSession
    complete_pending_swaps(spark, bronze)
    with files.working_folder(spark, f"{bronze}/_loading") as temp_dir:
        _report_rejects(lines, bronze, temp_dir)
        files_to_replace, rows_to_write = [], accepted_rows(lines)
        if files.list_names(spark, bronze):
            files_to_replace, rows_to_write = _find_changed_files(
                rows_to_write, bronze, temp_dir
            )
        swap_files(
            spark,
            bronze,
            files_to_replace,
            bronze_enrollment_writer(rows_to_write).save,
        )
    return register_bronze_enrollment(spark, bronze, table_name)
