"""Convert a vendor's bulk CSV exports into feed records for the delta load."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, octet_length, timestamp_add

from claimloom.errors import DataQualityError
from claimloom.functions.parsing import format_timestamp, validate_timestamp
from claimloom.operators.changes import change_time
from claimloom.operators.joins import join_lookup
from claimloom.operators.ordering import (
    assign_range_blocks,
    running_sum,
    with_running_aggregates,
)
from claimloom.schemas import CLAIM_FIELDS, EXPORT_COLUMNS, column_name
from claimloom.session import stored
from claimloom.sources import files
from claimloom.sources.csv_records import (
    padded_fields,
    field_at_position,
    header_positions,
)
from claimloom.sources.exports import audit_exports
from claimloom.sources.feed import distinct_names
from claimloom.sources.landing import land, next_delivery

log = logging.getLogger(__name__)

DEFAULT_INITIAL_TIMESTAMP = "2026-01-01T00:00:00"
_ADDED_COLUMNS = "file_id bigint, feed_seq bigint, updated_at string"


def rejects_folder(feed: str) -> str:
    """Return the folder where each load records its rejected files and the rejection reasons."""
    return f"{feed}/_rejects"


def list_export_folders(spark: SparkSession, feed: str) -> list[str]:
    """List the folder of each export load, in load order."""
    names = [
        name for name in files.list_names(spark, feed) if name.startswith("export_")
    ]
    return [f"{feed}/{name}" for name in sorted(names, key=len)]


def _resolve_first_timestamp(
    requested: str | None, max_timestamp: str | None, now: str | None
) -> str:
    if requested is None:
        next_timestamp = (
            max_timestamp
            and (
                datetime.fromisoformat(max_timestamp) + timedelta(minutes=1)
            ).isoformat()
        )
        requested = min(
            filter(None, [next_timestamp or DEFAULT_INITIAL_TIMESTAMP, now])
        )
    if max_timestamp and validate_timestamp(requested) <= max_timestamp:
        raise DataQualityError(
            f"the first stamp must be after {max_timestamp}, or no delta load would reach the records"
        )
    if now and requested > now:
        raise DataQualityError(f"the first stamp can't be after the present, {now}")
    return validate_timestamp(requested)


def _report_rejects(audit: DataFrame, feed: str) -> None:
    rejected = audit.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "reason"
    )
    if reason_counts := dict(rejected.groupBy("reason").count().collect()):
        files.with_isolated_append(rejected.write).json(rejects_folder(feed))
        log.warning(
            "Refused export files: %s; see %s", reason_counts, rejects_folder(feed)
        )


def _to_feed_records(
    export: DataFrame,
    new_files: DataFrame,
    max_seq: int,
    first_stamp: str,
    now: str | None,
) -> DataFrame:
    """Build feed records for ``new_files``. Only per-file counts are sorted; each record adds its in-file offset."""
    sort_columns = ["delivered_at", "file"]
    file_offsets = with_running_aggregates(
        assign_range_blocks(new_files, sort_columns),
        order=sort_columns,
        records=running_sum("records"),
    )
    known_fields = [name.upper() for name in CLAIM_FIELDS if name not in EXPORT_COLUMNS]
    field_names = list(
        dict.fromkeys([*known_fields, *distinct_names(new_files.select("header"))])
    )
    size_bytes = new_files.agg(
        F.sum(octet_length(col("file").cast("string")) + 64 + 4 * len(field_names))
    ).first()[0]
    records = export.filter("record_no > 0").select(
        "file", "record_no", padded_fields()
    )
    lookup = file_offsets.select(
        "file", "file_id", "records_before", header_positions(field_names)
    )
    joined = join_lookup(
        records, lookup, ["file"], spread_by=["record_no"], lookup_bytes=size_bytes
    )

    record_offset = col("records_before") + col("record_no") - 1
    timestamp = timestamp_add(
        "MINUTE", record_offset, lit(first_stamp).cast("timestamp_ntz")
    )
    return joined.select(
        "file_id",
        (record_offset + max_seq + 1).alias("feed_seq"),
        format_timestamp(least(timestamp, lit(now).cast("timestamp_ntz"))).alias(
            "updated_at"
        ),
        *(
            field_at_position(index).alias(column_name(name, EXPORT_COLUMNS))
            for index, name in enumerate(field_names)
        ),
    )


def load_export(
    export: DataFrame, feed: str, first_stamp: str | None = None, now: str | None = None
) -> int:
    """Append the records of valid, not yet loaded files to a Parquet feed and return the number added.

    Sequence numbers continue from the feed's maximum, ordered by delivery time, file and position. Each field
    becomes a string column, which is null for files that lack it. Timestamps increase by one minute per record from
    ``first_stamp``, which must be later than the feed's latest timestamp and defaults to one minute after it.

    If ``now`` is given, timestamps are capped at that time. Without the cap, a large export would push the delta
    load's watermark into the future, past real records that have yet to arrive.
    """
    spark = export.sparkSession
    delivery, _ = next_delivery(spark, feed, "export")
    with files.working_folder(spark, f"{feed}/_loading") as folder:
        existing = spark.read.schema(_ADDED_COLUMNS).parquet(
            feed, recursiveFileLookup=True
        )
        max_exprs = F.max("feed_seq").alias("feed_seq"), F.max(change_time()).alias(
            "time"
        )
        loaded_files = stored(existing.groupBy("file_id").agg(*max_exprs), folder)
        audit = stored(audit_exports(export), folder)
        new_files = stored(
            audit.filter("reason IS NULL AND records > 0").join(
                loaded_files, "file_id", "left_anti"
            ),
            folder,
        )
        if record_count := new_files.agg(F.sum("records")).first()[0] or 0:
            max_seq, max_timestamp = loaded_files.agg(
                F.max("feed_seq"), format_timestamp(F.max("time"))
            ).first()
            feed_records = _to_feed_records(
                export,
                new_files,
                max_seq or 0,
                _resolve_first_timestamp(first_stamp, max_timestamp, now),
                now,
            )
            land(spark, feed, delivery, feed_records.write.parquet, {})
        _report_rejects(audit, feed)
    log.info("Added %d exported records to %s", record_count, feed)
    return record_count
