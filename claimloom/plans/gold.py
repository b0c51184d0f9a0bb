"""Queries that build the Gold models, from staging to the risk score mart."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.masking import pack_ids, unpack_ids
from claimloom.jobs import gold as gold_jobs
from claimloom.jobs.lakehouse import run_lakehouse
from claimloom.jobs.refresh import refresh_scores
from claimloom.jobs.silver import build_silver
from claimloom.operators import population, scoring
from claimloom.operators.conditions import (
    to_flag_columns,
    condition_sets,
    conditions,
    documented_conditions,
)
from claimloom.plans.tables import DEMO_WATERMARK, open_tables, create_scratch_lake
from claimloom.schemas import PATIENT_CLAIM_YEAR
from claimloom.session import checkpointed, run_concurrently


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, then write and return the narrow staging table used for scoring and labelling."""
    tables = open_tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    build_silver(tables.feed, lake.silver, tables.salt, tables.feed_is_table)
    return gold_jobs.write_staged_claims(lake.silver.read(), lake.gold)


def stage_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the enrollment rows, masked the same way as claims and typed for scoring."""
    tables = open_tables(spark, data_dir)
    return gold_jobs.write_staged_beneficiaries(
        tables.enrollment, create_scratch_lake(spark).gold, tables.salt
    )


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each patient's age, sex, scoring model and demographic factor per payment year."""
    return create_scratch_lake(spark).gold.store(
        "patient_demographics", open_tables(spark, data_dir).demographics
    )


def patient_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's condition categories per year, with claim counts and any suppressing category."""
    tables = open_tables(spark, data_dir)
    documented = documented_conditions(
        tables.silver, tables.lookups.crosswalk, tables.lookups.hierarchy
    )
    return documented.select(
        *PATIENT_CLAIM_YEAR,
        "cc_category",
        "claim_count",
        "first_claim_date",
        "suppressed_by"
    )


def condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one 0/1 flag column per category for each patient and claim year with at least one condition."""
    return to_flag_columns(
        condition_sets(open_tables(spark, data_dir).conditions), "shown"
    )


def condition_flags_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``condition_flags`` with flags set to 0 where a more severe category is present."""
    return to_flag_columns(
        condition_sets(open_tables(spark, data_dir).conditions), "active"
    )


def patient_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart: demographic plus disease weight per Community patient and payment year."""
    return create_scratch_lake(spark).gold.store(
        "patient_risk_scores", open_tables(spark, data_dir).mart
    )


def new_enrollee_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base scores from sex and age for new enrollees, who are excluded from the mart."""
    tables = open_tables(spark, data_dir)
    return scoring.new_enrollee_base_scores(tables.demographics, tables.lookups.weights)


def institutional_score_comparison(
    spark: SparkSession, data_dir: str, model: str = "Institutional"
) -> DataFrame:
    """Compare each score in the mart with the score under another model's weights."""
    tables = open_tables(spark, data_dir)
    return scoring.compare_models(
        tables.demographics, tables.conditions, tables.lookups.weights, model
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and all six scoring tables, and count the stored rows and patients per table and year."""
    tables = open_tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    build_silver(tables.feed, lake.silver, tables.salt, tables.feed_is_table)
    gold_jobs.build_gold(
        lake.silver, tables.enrollment, tables.lookups, lake.gold, tables.salt
    )
    return gold_jobs.get_scoring_table_counts(lake.gold)


def risk_scores_incremental_refresh(
    spark: SparkSession, data_dir: str, mark: str = DEMO_WATERMARK
) -> DataFrame:
    """Build the mart up to a watermark, refresh it incrementally with later records, and return the score changes."""
    tables = open_tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    (history, delta), lookups = tables.split_feed(mark), tables.lookups
    _, demographics = run_concurrently(
        spark,
        lambda: build_silver(history, lake.silver, tables.salt, tables.feed_is_table),
        lambda: lake.gold.store("patient_demographics", tables.demographics),
    )
    initial_conditions = conditions(
        pack_ids(lake.silver.read()), lookups.crosswalk, lookups.hierarchy
    )
    scores = unpack_ids(
        scoring.risk_scores(pack_ids(demographics), initial_conditions, lookups.weights)
    )
    previous_scores = checkpointed(lake.gold.store("patient_risk_scores", scores))
    mart = lake.gold["patient_risk_scores"]
    refresh_scores(delta, lake.silver, mart, demographics, lookups, tables.salt)
    return scoring.score_changes(previous_scores, mart.read())


def feed_to_scores_run(
    spark: SparkSession, data_dir: str, mark: str = DEMO_WATERMARK
) -> DataFrame:
    """Run the end-to-end pipeline on the history, then the delta, and return scores, claim counts and labels."""
    tables = open_tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    for run_id, claims in zip(
        ("history", "delta"), tables.split_feed(mark), strict=True
    ):
        run_lakehouse(
            lake, run_id, claims, tables.enrollment, tables.lookups, tables.salt
        )
    mart = lake.gold["patient_risk_scores"].read()
    labels = lake.gold["readmission_labels"].read()
    return population.patient_year_overview(mart, lake.silver.read(), labels)
