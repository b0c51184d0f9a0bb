"""End-to-end pipelines: load a delivery through Bronze, Silver and Gold, or a bulk export into Silver."""

import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from claimloom.jobs.export_load import list_export_folders, load_export
from claimloom.jobs.gold import SCORING_TABLES, build_gold, write_labels
from claimloom.jobs.refresh import refresh_gold
from claimloom.jobs.silver import build_silver, merge_records
from claimloom.operators.cleaning import claim_versions, without_fields
from claimloom.operators.joins import is_small_input
from claimloom.schemas import ARRIVAL, quoted, vendor_spelling
from claimloom.session import run_concurrently
from claimloom.sources import files
from claimloom.sources.enrollment import (
    bronze_enrollment_writer,
    read_bronze_enrollment,
)
from claimloom.sources.feed import read_feed
from claimloom.sources.lake import Lake
from claimloom.sources.landing import (
    MAX_PAGE_SIZE,
    commit_delivery,
    land,
    land_delivery,
    next_delivery,
)
from claimloom.sources.lookups import Lookups, read_lookups, store_lookups
from claimloom.sources.year_table import YearTable

log = logging.getLogger(__name__)


def _land_enrollment(lake: Lake, enrollment: DataFrame) -> None:
    writer = (
        bronze_enrollment_writer(enrollment)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.options(**({} if is_small_input(enrollment) else files.GZIP_OPTIONS)).save(
        lake.bronze_enrollment
    )


def _read_deliveries(lake: Lake, names: list[str]) -> DataFrame:
    """Read all fields of the named deliveries. Deliveries landed by a job include their own field list."""
    field_lists = [
        (commit_delivery(lake.spark, lake.bronze_claims, name) or {}).get("fields")
        for name in names
    ]
    fields = (
        None
        if None in field_lists
        else [field for field_list in field_lists for field in field_list]
    )
    return read_feed(
        lake.spark, [f"{lake.bronze_claims}/{name}" for name in names], "json", fields
    )


def _file_listing_digest(*tables: YearTable) -> str:
    """Hash the tables' file names, which change on every write."""
    return hashlib.sha256(
        repr([sorted(table.file_sizes()) for table in tables]).encode()
    ).hexdigest()


def _content_digest(*tables: DataFrame) -> str:
    """Hash the tables' rows, independent of row order and file layout."""
    hashes = (
        table.selectExpr("CAST(xxhash64(to_json(struct(*))) AS decimal(38,0)) AS row")
        for table in tables
    )
    return str(reduce(DataFrame.union, hashes).agg(F.sum("row")).first()[0])


def _update_silver(lake: Lake, salt: str, unwanted: Sequence[str]) -> dict:
    """Load all pending Bronze deliveries into Silver, including any left by an abandoned run."""
    spark = lake.spark
    marker_folder = f"{lake.runs}/_merged"
    pending = sorted(
        set(files.list_names(spark, lake.bronze_claims))
        - set(files.list_names(spark, marker_folder))
    )
    digest_before = _file_listing_digest(lake.silver)
    if pending:
        lake.silver.finish_rewrites()
        digest_before = _file_listing_digest(lake.silver)
        write = merge_records if lake.silver.years() else build_silver
        write(
            without_fields(_read_deliveries(lake, pending), unwanted), lake.silver, salt
        )
    for name in pending:
        files.write_json_atomic(spark, f"{marker_folder}/{name}", {})
    return {
        "deliveries": pending,
        "before": digest_before,
        "after": _file_listing_digest(lake.silver),
    }


def _update_gold(lake: Lake, salt: str, merge: dict) -> None:
    """Refresh Gold incrementally if ``merge`` is the only change since the last update; otherwise rebuild it."""
    spark = lake.spark
    state_log = f"{lake.runs}/_gold"
    enrollment = read_bronze_enrollment(spark, lake.bronze_enrollment)
    lookups = read_lookups(spark, lake.lookups)
    tables = [lake.gold[name] for name in (*SCORING_TABLES, "readmission_labels")]
    state = {
        "inputs": _content_digest(enrollment, *lookups),
        "silver": _file_listing_digest(lake.silver),
        "gold": _file_listing_digest(*tables),
    }
    if state["silver"] != merge["after"] or files.read_last_log_entry(
        spark, state_log
    ) != state | {"silver": merge["before"]}:
        build_gold(lake.silver, enrollment, lookups, lake.gold, salt)
        write_labels(lake.gold)
    elif merge["before"] != merge["after"]:
        refresh_gold(
            claim_versions(_read_deliveries(lake, merge["deliveries"]), salt),
            lake.silver,
            lake.gold,
            lookups,
        )
    files.append_log_entry(
        spark, state_log, state | {"gold": _file_listing_digest(*tables)}
    )


def run_lakehouse(
    lake: Lake,
    run_id: str,
    claims: DataFrame,
    enrollment: DataFrame,
    lookups: Lookups,
    salt: str,
    unwanted_fields: Sequence[str] = (),
) -> None:
    """Ingest a claims delivery, overwrite the supplied enrollment years and update Gold.

    Each stage reads only the persisted output of earlier stages and writes a completion marker under ``run_id``
    (e.g. the date of a nightly run). Rerunning with the same ID resumes at the first stage without a marker.
    Bronze retains every field, while Silver excludes ``unwanted_fields``.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
        raise ValueError(f"a run id must be a plain folder name, not {run_id!r}")
    lake.require_salt(salt)

    def run_stage(name: str, func: Callable[..., Any], *args: object) -> dict:
        marker_path = f"{lake.runs}/{run_id}/{name}.json"
        if files.exists(lake.spark, marker_path):
            log.info("Run %s: %s was already finished", run_id, name)
        else:
            result = func(*args)
            files.write_json_atomic(
                lake.spark, marker_path, result if isinstance(result, dict) else {}
            )
            log.info("Run %s: finished %s", run_id, name)
        return files.read_json(lake.spark, marker_path)

    run_concurrently(
        lake.spark,
        partial(
            run_stage,
            "bronze_claims",
            land_delivery,
            claims,
            lake.bronze_claims,
            run_id,
        ),
        partial(run_stage, "bronze_enrollment", _land_enrollment, lake, enrollment),
        partial(run_stage, "lookups", store_lookups, lookups, lake.lookups),
    )
    merge_result = run_stage("silver", _update_silver, lake, salt, unwanted_fields)
    run_stage("gold", _update_gold, lake, salt, merge_result)


def _land_pull(lake: Lake) -> None:
    """Land exported records that are not yet in any pull as numbered pages, using the vendor's field names."""
    pull, previous_metadata = next_delivery(
        lake.spark, lake.bronze_claims, "export_pull"
    )
    load_folders = list_export_folders(lake.spark, lake.bronze_exports)
    if not (pending := load_folders[previous_metadata.get("loads", 0) :]):
        return
    records = read_feed(lake.spark, pending)
    feed_seq = col("feed_seq")
    last_landed_seq = records.agg(F.min(feed_seq)).first()[0] - 1
    vendor_names = {
        name: vendor_spelling(name)
        for name in records.columns
        if name not in ("file_id", "feed_seq")
    }
    json_line = expr(
        f"to_json(struct({', '.join(f'{quoted(name)} AS {quoted(vendor_names[name])}' for name in vendor_names)}))"
    )
    paged = records.select(
        feed_seq,
        ceil((feed_seq - last_landed_seq) / MAX_PAGE_SIZE).alias("page"),
        json_line.alias("line"),
    )
    writer = (
        paged.repartition("page")
        .sortWithinPartitions("page", feed_seq)
        .drop(feed_seq)
        .write.partitionBy("page")
    )
    metadata = {"loads": len(load_folders), "fields": [*vendor_names.values(), ARRIVAL]}
    land(lake.spark, lake.bronze_claims, pull, writer.text, metadata)


def run_export(
    lake: Lake,
    export: DataFrame,
    salt: str,
    first_stamp: str | None = None,
    now: str | None = None,
    unwanted_fields: Sequence[str] = (),
) -> None:
    """Load a bulk export's new files, with all their columns, through Bronze into Silver as a single pull.

    Timestamps are assigned by ``load_export``. Earlier pulls are neither read nor modified, and an interrupted
    run can be completed by rerunning it.
    """
    lake.require_salt(salt)
    load_export(export, lake.bronze_exports, first_stamp, now)
    _land_pull(lake)
    _update_silver(lake, salt, unwanted_fields)
