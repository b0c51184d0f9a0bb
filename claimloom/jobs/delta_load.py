"""Incremental load of claims updated since the stored watermark."""

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from claimloom.errors import DataQualityError
from claimloom.functions.parsing import validate_timestamp
from claimloom.operators.changes import is_changed_after
from claimloom.operators.joins import semi_join
from claimloom.session import workspace
from claimloom.sources import files
from claimloom.sources.feed import read_feed
from claimloom.sources.landing import (
    MAX_PAGE_SIZE,
    commit_delivery,
    land_delivery,
    next_delivery,
)

log = logging.getLogger(__name__)


class DeltaLoadResult(NamedTuple):
    """The record count, output directory (``None`` if nothing was loaded) and final watermark of a load."""

    records: int
    folder: str | None
    mark: str | None


def _watermark_digits(watermark: str) -> str:
    return re.sub(r"\D", "", watermark)


def _delivery_name_after(watermark: str | None) -> str:
    return f"after_{_watermark_digits(watermark) if watermark else 'start'}"


def read_watermark(spark: SparkSession, marks: str) -> str | None:
    """Return the highest watermark in the ``marks`` directory, or ``None`` before the first load."""
    file_names = files.list_names(spark, marks)
    return (
        files.read_json(spark, f"{marks}/{file_names[-1]}")["mark"]
        if file_names
        else None
    )


def write_watermark(spark: SparkSession, marks: str, watermark: str) -> None:
    """Persist ``watermark`` as the timestamp up to which records have been loaded."""
    files.write_json_atomic(
        spark,
        f"{marks}/{_watermark_digits(validate_timestamp(watermark))}.json",
        {"mark": watermark},
    )


def load_delta(
    feed: DataFrame, bronze: str, marks: str, page_size: int = MAX_PAGE_SIZE
) -> DeltaLoadResult:
    """Write records updated after the stored watermark to Bronze as JSON pages, then advance the watermark.

    The new watermark is the maximum ``updated_at`` loaded; using wall-clock time would skip records
    updated during the run. Each delivery is named after its starting watermark, so a restart detects
    pages written before the new watermark was saved and doesn't load them again.
    """
    spark = feed.sparkSession
    watermark = read_watermark(spark, marks)
    while delivery_metadata := commit_delivery(
        spark, bronze, _delivery_name_after(watermark)
    ):
        watermark = delivery_metadata["mark"]
        write_watermark(spark, marks, watermark)

    delta = feed.filter(is_changed_after(watermark))
    record_count, new_watermark = delta.agg(count("*"), F.max("updated_at")).first()
    if not record_count:
        log.info("Nothing has changed since %s", watermark)
        return DeltaLoadResult(0, None, watermark)
    delivery = _delivery_name_after(watermark)
    land_delivery(
        delta.filter(col("updated_at") <= new_watermark),
        bronze,
        delivery,
        {"mark": new_watermark},
        page_size,
    )
    write_watermark(spark, marks, new_watermark)
    log.info(
        "Landed %d records; the mark moved from %s to %s",
        record_count,
        watermark,
        new_watermark,
    )
    return DeltaLoadResult(record_count, f"{bronze}/{delivery}", new_watermark)


def load_missed_records(
    feed: DataFrame, bronze: str, marks: str, page_size: int = MAX_PAGE_SIZE
) -> DeltaLoadResult:
    """Backfill each record that ``load_delta`` skips exactly once, without advancing the watermark.

    These records have no timestamp or arrived after the watermark had passed it. Finding them compares
    sequence numbers across the entire feed and Bronze, so run this less often than the incremental load.
    """
    spark = feed.sparkSession
    watermark = read_watermark(feed.sparkSession, marks)
    files.make_dirs(spark, bronze)
    delivery, _ = next_delivery(spark, bronze, "missed")
    candidates = feed.filter(~is_changed_after(watermark))
    bronze_keys = (
        read_feed(spark, bronze, "json", ())
        .select("feed_seq", lit(True).alias("landed"))
        .dropna()
    )
    all_keys = bronze_keys.union(candidates.select("feed_seq", lit(False)))
    with workspace(spark) as materialize:
        missing_keys = materialize(
            all_keys.groupBy("feed_seq")
            .agg(bool_or("landed").alias("landed"))
            .filter("NOT landed")
        )
        record_count, non_null_count = missing_keys.agg(
            count("*"), count("feed_seq")
        ).first()
        if record_count > non_null_count:
            raise DataQualityError(
                "without a feed_seq, a missed record can't be told from a landed one"
            )
        if record_count:
            missed_records = semi_join(
                candidates, missing_keys.select("feed_seq"), ["feed_seq"]
            )
            row_number = F.row_number().over(
                Window.partitionBy("feed_seq").orderBy("updated_at")
            )
            deduplicated = (
                missed_records.withColumn("_copy_no", row_number)
                .filter("_copy_no = 1")
                .drop("_copy_no")
            )
            land_delivery(deduplicated, bronze, delivery, page_size=page_size)
    log.info("Landed %d records that were behind the mark %s", record_count, watermark)
    return DeltaLoadResult(
        record_count, f"{bronze}/{delivery}" if record_count else None, watermark
    )
