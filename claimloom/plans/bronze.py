"""Queries on raw source files: claim pages and enrollment files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.enrollment_load import load_enrollment
from claimloom.jobs.silver import records_of_pages
from claimloom.plans.tables import open_tables, create_scratch_lake
from claimloom.schemas import CLAIM_FIELDS
from claimloom.session import stored
from claimloom.sources import enrollment, pages


def bronze_pages_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every parseable record of the landed pages as strings. Log a warning if any are corrupt."""
    with records_of_pages(open_tables(spark, data_dir).pages, ()) as records:
        return stored(records.select("page_id", "pull_id", *CLAIM_FIELDS))


def bronze_page_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List empty pages, malformed arrays and unparseable lines, so the affected pages can be downloaded again."""
    return pages.page_parse_errors(open_tables(spark, data_dir).pages)


def bronze_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing pages, duplicate pages and parsed versus expected record counts for each pull."""
    return pages.pull_completeness(open_tables(spark, data_dir).pages)


def bronze_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the pages, for cataloging and schema drift detection."""
    return pages.schema_profile(open_tables(spark, data_dir).pages)


def beneficiary_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrollment files into a registered table partitioned by year, and read that table."""
    lines = enrollment.explode_file_lines(open_tables(spark, data_dir).enrollment_files)
    return load_enrollment(
        lines,
        create_scratch_lake(spark).bronze_enrollment,
        f"bronze_enrollment_{uuid.uuid4().hex}",
    )


def beneficiary_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the filename year, missing scoring columns and malformed lines for each enrollment file."""
    return enrollment.audit_files(
        enrollment.explode_file_lines(open_tables(spark, data_dir).enrollment_files)
    )
