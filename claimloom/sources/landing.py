"""Idempotent ingestion into Bronze. Each delivery is staged in full, then committed to its own directory."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import is_small_input
from claimloom.sources import files

MAX_PAGE_SIZE = 1000
# Gzip files aren't splittable, so each is read by a single task.
RECORDS_PER_COMPRESSED_FILE = 100_000


def require_page_size(page_size: int) -> int:
    """Return ``page_size``, or raise ``ValueError`` if it is outside the feed's allowed range."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} records, not {page_size}")
    return page_size


def land(
    spark: SparkSession,
    bronze: str,
    delivery: str,
    write_fn: Callable[[str], None],
    notes: dict,
) -> None:
    """Write a delivery using ``write_fn`` and commit it at most once per ``delivery`` name.

    Files are written to a staging directory and moved into place only when the write completes, so an
    interrupted run never leaves a partial delivery that a retry would duplicate.
    """
    staging_dir = f"{bronze}/_landing/{delivery}"
    if not files.exists(spark, f"{staging_dir}/ready.json"):
        attempt_id = uuid.uuid4().hex
        write_fn(f"{staging_dir}/{attempt_id}")
        files.write_json_atomic(
            spark, f"{staging_dir}/ready.json", {"attempt": attempt_id, "notes": notes}
        )
    commit_delivery(spark, bronze, delivery)


def land_delivery(
    records: DataFrame,
    bronze: str,
    delivery: str,
    notes: dict | None = None,
    page_size: int | None = None,
) -> None:
    """Land records as JSON Lines, saving their ``fields`` as metadata. Each task writes its own files or pages.

    Large inputs are compressed because every line repeats all field names.
    """
    writer = records.write
    if not is_small_input(records):
        writer = writer.options(
            **files.GZIP_OPTIONS, maxRecordsPerFile=RECORDS_PER_COMPRESSED_FILE
        )
    if page_size is not None:
        writer = writer.option("maxRecordsPerFile", require_page_size(page_size))
    land(
        records.sparkSession,
        bronze,
        delivery,
        writer.json,
        {"fields": records.columns, **(notes or {})},
    )


def commit_delivery(spark: SparkSession, bronze: str, delivery: str) -> dict | None:
    """Ensure a fully staged delivery is committed and return its metadata, or ``None`` if it isn't fully staged."""
    staging_dir = f"{bronze}/_landing/{delivery}"
    if not files.exists(spark, f"{staging_dir}/ready.json"):
        return None
    manifest = files.read_json(spark, f"{staging_dir}/ready.json")
    files.move_folder(
        spark, f"{staging_dir}/{manifest['attempt']}", f"{bronze}/{delivery}"
    )
    return manifest["notes"]


def next_delivery(spark: SparkSession, bronze: str, prefix: str) -> tuple[str, dict]:
    """Commit the latest fully staged delivery for ``prefix``, and return the next name and that delivery's metadata."""
    matches = (
        re.fullmatch(rf"{prefix}_(\d+)", name)
        for name in files.list_names(spark, f"{bronze}/_landing")
    )
    for seq in sorted((int(match[1]) for match in matches if match), reverse=True):
        if (notes := commit_delivery(spark, bronze, f"{prefix}_{seq}")) is not None:
            return f"{prefix}_{seq + 1}", notes
    return f"{prefix}_1", {}
