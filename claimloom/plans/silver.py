"""Queries that build, maintain and read the Silver claims."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.jobs import rotation
from claimloom.jobs.lakehouse import run_export
from claimloom.jobs.silver import build_silver, merge_records, quarantine_rejects
from claimloom.operators import cleaning, population
from claimloom.operators.leaks import find_raw_id_leaks
from claimloom.plans.tables import (
    DEMO_WATERMARK,
    RawTables,
    open_tables,
    create_scratch_lake,
)
from claimloom.schemas import ARRIVAL, CLAIM_KEY
from claimloom.session import run_concurrently, new_scratch_path, create_small_df
from claimloom.sources import files
from claimloom.sources.exports import parse_export_table, format_extra_fields
from claimloom.sources.feed import read_feed
from claimloom.sources.lake import Lake
from claimloom.sources.year_table import YearTable


def _build_scratch_silver(tables: RawTables, records: DataFrame) -> YearTable:
    silver = create_scratch_lake(tables.spark).silver
    build_silver(records, silver, tables.salt, tables.feed_is_table)
    return silver


def claims_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Silver from the raw claims: validated, masked, typed and deduplicated to one row per claim."""
    tables = open_tables(spark, data_dir)
    return _build_scratch_silver(tables, tables.feed).read()


def silver_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and return reconciliation counts: rows read, rows dropped by reason, and rows written."""
    tables = open_tables(spark, data_dir)
    summary = build_silver(
        tables.feed,
        create_scratch_lake(spark).silver,
        tables.salt,
        tables.feed_is_table,
    )
    return create_small_df(
        spark,
        [summary._asdict()],
        ", ".join(f"{name} bigint" for name in summary._fields),
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, mark: str = DEMO_WATERMARK
) -> DataFrame:
    """Build Silver from the history up to a watermark, upsert the later records, and return the merged table."""
    tables = open_tables(spark, data_dir)
    history, delta = tables.split_feed(mark)
    silver = _build_scratch_silver(tables, history)
    merge_records(delta, silver, tables.salt, tables.feed_is_table)
    return silver.read()


def _build_lake_from_exports(tables: RawTables, mark: str) -> Lake:
    """Load the exports into a scratch lake in two batches: those delivered up to ``mark``, then those after it."""
    lake = create_scratch_lake(tables.spark)
    is_historical = col("delivered_at") <= lit(mark).cast("timestamp_ntz")
    files.make_dirs(tables.spark, lake.silver.path)
    for batch_filter in (is_historical, ~is_historical):
        run_export(
            lake,
            parse_export_table(tables.export_files.filter(batch_filter)),
            tables.salt,
        )
    return lake


def export_to_silver_run(
    spark: SparkSession, data_dir: str, mark: str = DEMO_WATERMARK
) -> DataFrame:
    """Load the bulk exports through Bronze into Silver in two batches, and return Silver with its extra fields."""
    silver = _build_lake_from_exports(open_tables(spark, data_dir), mark).silver
    claims = silver.read_all_columns()
    declared_columns = silver.read().columns
    extra_fields = format_extra_fields(
        [name for name in claims.columns if name not in (*declared_columns, ARRIVAL)]
    )
    return claims.select(*declared_columns, extra_fields.alias("further_fields")).drop(
        "feed_seq"
    )


def raw_id_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the bulk exports and find raw patient IDs that leaked into its text fields."""
    tables = open_tables(spark, data_dir)
    lake = _build_lake_from_exports(tables, DEMO_WATERMARK)
    export_ids = read_feed(spark, lake.bronze_exports, extra_fields=()).select(
        "desynpuf_id"
    )
    raw_ids = export_ids.union(tables.enrollment.select("desynpuf_id"))
    return find_raw_id_leaks(lake.silver.read_all_columns(), raw_ids, tables.salt)


def silver_year_overwrite(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2025, 2026),
    mark: str = DEMO_WATERMARK,
) -> DataFrame:
    """Load Silver from history, then overwrite only the given year partitions from the full feed.

    ``load_no`` identifies the load that wrote each row.
    """
    tables = open_tables(spark, data_dir)
    silver = create_scratch_lake(spark).silver
    history, _ = tables.split_feed(mark)
    silver.replace_years(
        cleaning.silver_claims(history, tables.salt).withColumn("load_no", lit(1))
    )
    reprocessed_claims = cleaning.silver_claims(tables.feed, tables.salt).filter(
        silver.in_years(years)
    )
    silver.replace_years(reprocessed_claims.withColumn("load_no", lit(2)))
    claims = YearTable(
        spark, silver.path, silver.year_column, f"{silver.schema}, load_no int"
    ).read()
    return claims.select(
        *CLAIM_KEY,
        "claim_year",
        "feed_seq",
        "claim_start_date",
        "claim_payment_amount",
        "load_no",
    )


def silver_year_read(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Build and register Silver, then summarize one year by month, pruning the other year partitions."""
    tables = open_tables(spark, data_dir)
    silver_table = _build_scratch_silver(tables, tables.feed).register(
        f"silver_claims_{uuid.uuid4().hex}"
    )
    return population.monthly_claims(silver_table, year)


def claims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims, payments, adjustments and length of stay per claim year."""
    return population.yearly_claims(open_tables(spark, data_dir).silver)


def rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that are missing a key, with a rejection reason, so that the vendor can resend them."""
    tables = open_tables(spark, data_dir)
    return quarantine_rejects(
        tables.feed, new_scratch_path(spark, "quarantine"), tables.salt
    )


def salt_rotation(
    spark: SparkSession, data_dir: str, new_salt: str = "demo-salt-2027"
) -> DataFrame:
    """Write Silver and staged beneficiaries, rotate both to a new salt, and count rows per patient."""
    tables = open_tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    masked_tables = {
        "claim_rows": lake.silver,
        "beneficiary_rows": lake.gold["stage_beneficiaries"],
    }
    run_concurrently(
        spark,
        lambda: build_silver(
            tables.feed, lake.silver, tables.salt, tables.feed_is_table
        ),
        lambda: lake.gold.store("stage_beneficiaries", tables.beneficiaries),
    )
    bronze = [tables.feed, tables.enrollment]
    rotation.rotate_salt(list(masked_tables.values()), bronze, tables.salt, new_salt)
    return rotation.count_rows_per_patient(
        masked_tables, rotation.build_hash_mapping(bronze, tables.salt, new_salt)
    )
