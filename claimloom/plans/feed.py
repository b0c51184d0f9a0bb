"""Queries on the vendor's feed and its ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from claimloom.jobs.delta_load import load_delta, write_watermark
from claimloom.jobs.export_load import load_export
from claimloom.operators import changes, load_history
from claimloom.plans.tables import DEMO_WATERMARK, open_tables
from claimloom.schemas import CLAIM_FIELDS, extra_field_names
from claimloom.session import new_scratch_path
from claimloom.sources.exports import parse_export_table, format_extra_fields
from claimloom.sources.feed import read_feed


def claims_delta_load(
    spark: SparkSession, data_dir: str, mark: str = DEMO_WATERMARK
) -> DataFrame:
    """Run the delta load from a stored watermark and return the landed records with the new watermark."""
    feed = open_tables(spark, data_dir).feed
    scratch_dir = new_scratch_path(spark, "delta_load")
    write_watermark(spark, f"{scratch_dir}/marks", mark)
    load_result = load_delta(feed, f"{scratch_dir}/bronze", f"{scratch_dir}/marks")
    landed = (
        read_feed(spark, load_result.folder, "json", ())
        if load_result.folder
        else feed.limit(0)
    )
    return landed.withColumn("new_mark", lit(load_result.mark))


def claims_export_load(
    spark: SparkSession, data_dir: str, first_stamp: str = DEMO_WATERMARK
) -> DataFrame:
    """Load the bulk exports, assigning sequence numbers and timestamps, and return the feed with extra fields."""
    feed_dir = new_scratch_path(spark, "exported_feed")
    load_export(
        parse_export_table(open_tables(spark, data_dir).export_files),
        feed_dir,
        first_stamp,
    )
    feed = read_feed(spark, feed_dir)
    return feed.select(
        (col("file_id") if "file_id" in feed.columns else lit(None))
        .cast("bigint")
        .alias("file_id"),
        "feed_seq",
        *(coalesce(name, lit("")).alias(name) for name in CLAIM_FIELDS),
        format_extra_fields(
            [name for name in extra_field_names(feed.columns) if name != "file_id"]
        ).alias("further_fields"),
    )


def feed_page_slice(
    spark: SparkSession,
    data_dir: str,
    updated_after: str = "2025-01-01T00:00:00",
    page: int = 3,
    limit: int = 100,
) -> DataFrame:
    """Return one page of the records changed after ``updated_after``, with pagination totals."""
    return changes.get_changes_page(
        open_tables(spark, data_dir).feed, updated_after, page, limit
    )


def feed_pages_per_day(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Count changed records and required pages per day, for sizing daily exports."""
    return changes.count_pages_per_day(open_tables(spark, data_dir).feed, limit)


def backfill_updated_at(
    spark: SparkSession, data_dir: str, base: str = DEMO_WATERMARK
) -> DataFrame:
    """Backfill missing ``updated_at`` values with synthetic timestamps so that delta loads pick up the records."""
    return changes.backfill_timestamps(open_tables(spark, data_dir).feed, base)


def late_arriving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving records and their lag behind the watermark, for sizing the lookback window."""
    return changes.find_late_arrivals(open_tables(spark, data_dir).feed)


def load_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged load's starting watermark and its expected row and page counts."""
    tables = open_tables(spark, data_dir)
    return load_history.run_windows(tables.feed, tables.load_runs)


def clock_mark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records missed by all logged loads because each advanced the watermark to its own finish time."""
    tables = open_tables(spark, data_dir)
    return load_history.missed_records(tables.feed, tables.load_runs)
