"""Command-line interface with one subcommand per batch or streaming job, plus ``query`` for named queries."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimloom import schemas
from claimloom.errors import DataQualityError
from claimloom.jobs.compaction import TARGET_FILE_BYTES, compact
from claimloom.jobs.delta_load import load_delta, load_missed_records
from claimloom.jobs.enrollment_load import load_enrollment
from claimloom.jobs.export_load import load_export
from claimloom.jobs.gold import build_gold, write_labels
from claimloom.jobs.lakehouse import run_export, run_lakehouse
from claimloom.jobs.readmission_model import score_mart, train_model
from claimloom.jobs.refresh import refresh_scores
from claimloom.jobs.rotation import rotate_lake_salt
from claimloom.jobs.silver import (
    build_silver,
    merge_records,
    quarantine_rejects,
    records_of_pages,
)
from claimloom.ml.model import DEFAULT_SETTINGS, BoostingSettings
from claimloom.operators import quality
from claimloom.operators.cleaning import without_fields
from claimloom.operators.conditions import suppress_flags
from claimloom.operators.leaks import find_raw_id_leaks
from claimloom.plans.index import named_queries
from claimloom.plans.tables import SALT_SETTING
from claimloom.session import build_session, checkpointed
from claimloom.sources.enrollment import read_enrollment_lines, read_bronze_enrollment
from claimloom.sources.exports import read_export_files
from claimloom.sources.feed import FEED_FORMATS, read_feed, stream_feed
from claimloom.sources.lake import Gold, Lake, silver_table
from claimloom.sources.lookups import read_lookup_csv, read_lookups, store_lookups
from claimloom.sources.pages import read_page_folder
from claimloom.sources.salts import require_salt
from claimloom.streaming import intake, upserts
from claimloom.streaming.progress import StreamConfig

log = logging.getLogger(__name__)

SALT_ENV_VAR = "CLAIMLOOM_SALT"

# The data quality stream shuffles only one row per day, so a few partitions suffice on any cluster.
MONITOR_PARTITIONS = "4"

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

# Option definitions for all commands. Options without a default are required.
_OPTIONS = {
    "feed": {"help": "file or folder of raw claim records"},
    "format": {
        "help": "format of the claim records",
        "choices": FEED_FORMATS,
        "default": "parquet",
    },
    "extra-fields": {
        "help": "read just these further fields, with no pass to find all",
        "nargs": "*",
        "default": None,
    },
    "without-fields": {
        "help": "further fields of the feed to keep out of Silver",
        "nargs": "*",
        "default": (),
    },
    "export": {"help": "CSV file or folder of claims without record numbers"},
    "first-stamp": {
        "help": "yyyy-MM-ddTHH:mm:ss of the first record; else it follows the last",
        "default": None,
    },
    "target-bytes": {
        "help": "size of the files to write",
        "type": int,
        "default": TARGET_FILE_BYTES,
    },
    "flags": {
        "help": "Parquet table of patient_id_hash, claim_year and the 0/1 columns hcc_1, hcc_2 and so on"
    },
    "max-category": {
        "help": "number of the last flag column",
        "type": int,
        "default": schemas.MAX_CATEGORY,
    },
    "pages": {"help": "folder of pages downloaded from the vendor"},
    "files": {"help": "folder of delivered enrollment CSV files"},
    "enrollment": {"help": "Bronze enrollment folder, or a path ending in .parquet"},
    "crosswalk": {"help": "CSV file of codes and their categories"},
    "hierarchy": {"help": "CSV file of parent and excluded categories"},
    "weights": {"help": "CSV file of factor weights"},
    "lookups": {"help": "folder of the three lookup tables"},
    "bronze": {"help": "Bronze folder to write to"},
    "marks": {"help": "folder of the stored high-water marks"},
    "silver": {"help": "folder of the Silver claims"},
    "gold": {"help": "folder of the Gold tables"},
    "lake": {"help": "folder of all layers"},
    "run-id": {"help": "name of this run; the same name resumes it"},
    "table": {
        "help": "name of the table in the catalog",
        "default": "bronze_enrollment",
    },
    "database": {"help": "existing database of the catalog", "default": "default"},
    "model": {"help": "folder of the model's versions"},
    "metrics": {"help": "folder of the metrics documents"},
    "trees": {
        "help": "number of boosted trees",
        "type": int,
        "default": DEFAULT_SETTINGS.trees,
    },
    "output": {"help": "folder to write to"},
    "history": {"help": "folder in which the stream keeps the claims seen so far"},
    "progress": {"help": "shared folder in which the stream keeps its progress"},
    "interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'",
        "default": None,
    },
    "files-per-batch": {
        "help": "most files in one batch",
        "type": int,
        "default": None,
    },
    "salt-file": {
        "help": f"file that holds the masking salt; else ${SALT_ENV_VAR} is used",
        "default": None,
    },
    "new-salt-file": {"help": "file that holds the salt to change to"},
    "data": {"help": "folder of raw NAME.parquet tables, or a lake"},
    "name": {
        "help": "a query that 'list' shows",
        "choices": named_queries(),
        "metavar": "NAME",
    },
    "parameters": {
        "help": 'the query\'s parameters, such as {"page": 2}',
        "type": json.loads,
        "default": {},
    },
    "statement": {"help": "a Spark SQL query"},
    "save": {
        "help": "new folder for the whole result as Parquet; else its first rows are shown",
        "default": None,
    },
}
_FEED_OPTIONS = ("feed", "format", "extra-fields")
_SILVER_OPTIONS = ("silver", "without-fields", "salt-file")
_STREAM_OPTIONS = (*_FEED_OPTIONS, "progress", "interval", "files-per-batch")
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _read_salt(path: str | None) -> str | None:
    """Read the salt from a file or the environment, never from CLI arguments, which other users can see."""
    return (
        Path(path).read_text("utf-8").rstrip("\r\n")
        if path
        else os.environ.get(SALT_ENV_VAR)
    )


def _salt(args: Arguments) -> str:
    if salt := _read_salt(args.salt_file):
        return salt
    raise SystemExit(f"give the masking salt with --salt-file or in ${SALT_ENV_VAR}")


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="seconds")


def _get_extra_fields(args: Arguments) -> list[str] | None:
    if args.extra_fields is None:
        return None
    log.warning("Any further fields but %s are left out", args.extra_fields)
    return [*args.extra_fields, *map(str.upper, args.extra_fields), schemas.ARRIVAL]


def _read_feed_from_args(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_feed(spark, args.feed, args.format, _get_extra_fields(args))


def _read_stream_from_args(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, StreamConfig]:
    feed = stream_feed(
        spark, args.feed, args.format, _get_extra_fields(args), args.files_per_batch
    )
    return feed, StreamConfig(args.progress, args.interval)


def _write_to_silver(write_fn: Callable, records: DataFrame, args: Arguments) -> None:
    write_fn(
        without_fields(records, args.without_fields),
        silver_table(records.sparkSession, args.silver),
        _salt(args),
    )


def _read_enrollment_from_args(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.enrollment.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.ENROLLMENT).parquet(args.enrollment)
    return read_bronze_enrollment(spark, args.enrollment)


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _show_and_enforce_checks(checks: DataFrame) -> None:
    checks = checkpointed(checks)
    checks.show(truncate=False)
    quality.require_checks_passed(checks)


@_command(
    "run",
    "lake",
    "run-id",
    *_FEED_OPTIONS,
    "enrollment",
    "lookups",
    "without-fields",
    "salt-file",
)
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline on a delivery: Bronze, Silver, Gold and readmission labels."""
    inputs = (
        _read_feed_from_args(spark, args),
        _read_enrollment_from_args(spark, args),
        read_lookups(spark, args.lookups),
    )
    run_lakehouse(
        Lake(spark, args.lake), args.run_id, *inputs, _salt(args), args.without_fields
    )


@_command("run-export", "export", "lake", "first-stamp", "without-fields", "salt-file")
def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Ingest new files from a bulk CSV export into Bronze and Silver."""
    export = read_export_files(spark, args.export)
    run_export(
        Lake(spark, args.lake),
        export,
        _salt(args),
        args.first_stamp,
        _utc_now_iso(),
        args.without_fields,
    )


@_command("load-export", "export", "feed", "first-stamp")
def _load_export(spark: SparkSession, args: Arguments) -> None:
    """Append a bulk CSV export to a Parquet feed, assigning sequence numbers and timestamps."""
    load_export(
        read_export_files(spark, args.export),
        args.feed,
        args.first_stamp,
        _utc_now_iso(),
    )


@_command("load-delta", *_FEED_OPTIONS, "bronze", "marks")
def _load_delta(spark: SparkSession, args: Arguments) -> None:
    """Ingest claims updated since the stored watermark, then advance the watermark."""
    load_delta(_read_feed_from_args(spark, args), args.bronze, args.marks)


@_command("load-missed", *_FEED_OPTIONS, "bronze", "marks")
def _load_missed(spark: SparkSession, args: Arguments) -> None:
    """Backfill records the incremental load skips because they arrived late or have no timestamp."""
    load_missed_records(_read_feed_from_args(spark, args), args.bronze, args.marks)


@_command("load-enrollment", "files", "bronze", "table")
def _load_enrollment(spark: SparkSession, args: Arguments) -> None:
    """Load yearly enrollment files into a registered Bronze table."""
    load_enrollment(read_enrollment_lines(spark, args.files), args.bronze, args.table)


@_command("load-lookups", "crosswalk", "hierarchy", "weights", "lookups")
def _load_lookups(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the crosswalk, hierarchy and weights lookup tables from CSV files."""
    store_lookups(
        read_lookup_csv(spark, args.crosswalk, args.hierarchy, args.weights),
        args.lookups,
    )


@_command("build-silver", *_FEED_OPTIONS, *_SILVER_OPTIONS)
def _build_silver(spark: SparkSession, args: Arguments) -> None:
    """Build Silver from raw records, overwriting the year partitions present in the input."""
    _write_to_silver(build_silver, _read_feed_from_args(spark, args), args)


@_command("build-silver-from-pages", "pages", *_SILVER_OPTIONS)
def _build_silver_from_pages(spark: SparkSession, args: Arguments) -> None:
    """Build Silver from the vendor's JSON pages, skipping and reporting corrupt pages."""
    with records_of_pages(read_page_folder(spark, args.pages)) as records:
        _write_to_silver(build_silver, records, args)


@_command("merge-silver", *_FEED_OPTIONS, *_SILVER_OPTIONS)
def _merge_silver(spark: SparkSession, args: Arguments) -> None:
    """Upsert new and corrected records into Silver."""
    _write_to_silver(merge_records, _read_feed_from_args(spark, args), args)


@_command("merge-silver-from-pages", "pages", *_SILVER_OPTIONS)
def _merge_silver_from_pages(spark: SparkSession, args: Arguments) -> None:
    """Upsert records from the vendor's JSON pages into Silver, skipping and reporting corrupt pages."""
    with records_of_pages(read_page_folder(spark, args.pages)) as records:
        _write_to_silver(merge_records, records, args)


@_command("compact-silver", "silver", "target-bytes")
def _compact_silver(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files in each year partition of Silver."""
    compact(silver_table(spark, args.silver), args.target_bytes)


@_command("compact-lake", "lake", "target-bytes")
def _compact_lake(spark: SparkSession, args: Arguments) -> None:
    """Compact Silver and all Gold tables in a lake."""
    for table in Lake(spark, args.lake).masked_tables().values():
        compact(table, args.target_bytes)


@_command("quarantine", *_FEED_OPTIONS, "output", "salt-file")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine records with a missing key in a new directory, along with the rejection reason."""
    quarantine_rejects(_read_feed_from_args(spark, args), args.output, _salt(args))


@_command("build-gold", "silver", "enrollment", "lookups", "gold", "salt-file")
def _build_gold(spark: SparkSession, args: Arguments) -> None:
    """Validate the sources, then overwrite the scoring tables and readmission labels."""
    gold = Gold(spark, args.gold)
    silver = silver_table(spark, args.silver)
    build_gold(
        silver,
        _read_enrollment_from_args(spark, args),
        read_lookups(spark, args.lookups),
        gold,
        _salt(args),
    )
    write_labels(gold)


@_command("refresh-scores", *_FEED_OPTIONS, *_SILVER_OPTIONS, "lookups", "gold")
def _refresh_scores(spark: SparkSession, args: Arguments) -> None:
    """Upsert an incremental batch into Silver and rescore only the affected patients in the mart."""
    gold = Gold(spark, args.gold)
    delta = without_fields(_read_feed_from_args(spark, args), args.without_fields)
    demographics = gold["patient_demographics"].read()
    lookups = read_lookups(spark, args.lookups)
    refresh_scores(
        delta,
        silver_table(spark, args.silver),
        gold["patient_risk_scores"],
        demographics,
        lookups,
        _salt(args),
    )


@_command("suppress-flags", "flags", "lookups", "max-category", "output")
def _suppress_flags(spark: SparkSession, args: Arguments) -> None:
    """Apply the HCC hierarchy to a wide table of condition flags and write the result to a new directory."""
    hierarchy = read_lookups(spark, args.lookups).hierarchy
    suppress_flags(
        spark.read.parquet(args.flags), hierarchy, args.max_category
    ).write.parquet(args.output)


@_command("test-leaks", "lake", "save", "salt-file")
def _test_leaks(spark: SparkSession, args: Arguments) -> None:
    """Scan Silver's text fields for raw patient IDs; exit with status 1 if any are found."""
    lake = Lake(spark, args.lake)
    lake.require_salt(_salt(args))
    leaks = checkpointed(
        find_raw_id_leaks(lake.silver.read_all_columns(), lake.raw_ids(), _salt(args))
    )
    if args.save:
        leaks.write.parquet(args.save)
    if counts_by_column := dict(leaks.groupBy("column_name").count().collect()):
        raise DataQualityError(
            f"claims that mention a raw patient id, by column: {counts_by_column}"
        )


@_command("test-sources", "silver", "enrollment", "salt-file")
def _test_sources(spark: SparkSession, args: Arguments) -> None:
    """Run the four not-null checks; exit with status 1 if any fail."""
    require_salt(spark, _salt(args), args.silver)
    silver = silver_table(spark, args.silver).read()
    _show_and_enforce_checks(
        quality.patient_id_tests(
            silver, _read_enrollment_from_args(spark, args), _salt(args)
        )
    )


@_command("test-mart", "gold")
def _test_mart(spark: SparkSession, args: Arguments) -> None:
    """Profile the risk score mart; exit with status 1 if it fails validation."""
    _show_and_enforce_checks(
        quality.profile_mart(Gold(spark, args.gold)["patient_risk_scores"].read())
    )


@_command("register", "lake", "database")
def _register(spark: SparkSession, args: Arguments) -> None:
    """Register the Silver and Gold tables in the catalog for SQL queries and dashboards."""
    for name, table in Lake(spark, args.lake).masked_tables().items():
        table.register(f"{args.database}.{name}", all_columns=True)


@_command("rotate-salt", "lake", "salt-file", "new-salt-file")
def _rotate_salt(spark: SparkSession, args: Arguments) -> None:
    """Re-key Silver and all Gold tables in a lake with a new salt."""
    rotate_lake_salt(
        Lake(spark, args.lake), _salt(args), _read_salt(args.new_salt_file)
    )


@_command("train", "gold", "model", "metrics", "trees")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit, evaluate and save a new version of the readmission model."""
    train_model(
        Gold(spark, args.gold),
        args.model,
        args.metrics,
        BoostingSettings(trees=args.trees),
    )


@_command("score", "gold", "model")
def _score(spark: SparkSession, args: Arguments) -> None:
    """Score every row of the mart with the latest model and save the readmission probabilities."""
    score_mart(Gold(spark, args.gold), args.model)


@_command("stream-bronze", *_STREAM_OPTIONS, "bronze")
def _stream_bronze(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming files into Bronze with exactly-once semantics."""
    feed, stream_config = _read_stream_from_args(spark, args)
    intake.land_stream(feed, args.bronze, stream_config).awaitTermination()


@_command("stream-records", *_STREAM_OPTIONS, "output", "salt-file")
def _stream_records(spark: SparkSession, args: Arguments) -> None:
    """Validate, mask and deduplicate streaming records, and append them to the output."""
    feed, stream_config = _read_stream_from_args(spark, args)
    intake.deduplicate_stream(
        feed, args.output, _salt(args), stream_config
    ).awaitTermination()


@_command("stream-quality", *_STREAM_OPTIONS, "output")
def _stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Track daily counts of records, invalid keys, missing dates and adjustments."""
    spark.conf.set("spark.sql.shuffle.partitions", MONITOR_PARTITIONS)
    feed, stream_config = _read_stream_from_args(spark, args)
    intake.monitor_quality(feed, args.output, stream_config).awaitTermination()


@_command("stream-silver", *_STREAM_OPTIONS, *_SILVER_OPTIONS)
def _stream_silver(spark: SparkSession, args: Arguments) -> None:
    """Upsert streaming records into Silver."""
    feed, stream_config = _read_stream_from_args(spark, args)
    projected_feed = without_fields(feed, args.without_fields)
    upserts.upsert_silver(
        projected_feed, silver_table(spark, args.silver), _salt(args), stream_config
    ).awaitTermination()


@_command("stream-alerts", *_STREAM_OPTIONS, "history", "output", "salt-file")
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Update the 30-day readmission alerts from the claims stream."""
    feed, stream_config = _read_stream_from_args(spark, args)
    alerts = upserts.alerts_table(spark, args.output)
    upserts.track_readmissions(
        feed, args.history, alerts, _salt(args), stream_config
    ).awaitTermination()


@_command(
    "stream-scores",
    *_STREAM_OPTIONS,
    "history",
    "lookups",
    "gold",
    "output",
    "salt-file",
)
def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Update a risk score mart from the claims stream, using the demographics stored in Gold."""
    feed, stream_config = _read_stream_from_args(spark, args)
    mart = Gold(spark, args.output)["patient_risk_scores"]
    demographics = Gold(spark, args.gold)["patient_demographics"]
    require_salt(spark, _salt(args), demographics.path)
    lookups = read_lookups(spark, args.lookups)
    upserts.track_scores(
        feed,
        args.history,
        mart,
        demographics.read(),
        lookups,
        _salt(args),
        stream_config,
    ).awaitTermination()


@_command("query", "name", "data", "parameters", "save", "salt-file")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    if salt := _read_salt(args.salt_file):
        spark.conf.set(SALT_SETTING, salt)
    parameters = dict(args.parameters)
    if "settings" in parameters:
        parameters["settings"] = BoostingSettings(**parameters["settings"])
    _save_or_show(named_queries()[args.name](spark, args.data, **parameters), args)


@_command("sql", "statement", "lake", "save")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run an ad hoc SQL query against silver_claims and the Gold tables in a lake."""
    for name, table in Lake(spark, args.lake).masked_tables().items():
        table.read_all_columns().createOrReplaceTempView(name)
    _save_or_show(spark.sql(args.statement), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Jobs and queries of the claims lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            parameters = "".join(
                f" [{parameter}]"
                for parameter in list(inspect.signature(query).parameters)[2:]
            )
            print(f"{name:33}{query.__doc__.splitlines()[0]}{parameters}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(), args)
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    return 0
