"""Queries on diagnosis codes and condition categories."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import cleaning, coding, comorbidity, score_audit
from claimloom.operators.conditions import categorized_diagnoses
from claimloom.plans.tables import open_tables
from claimloom.schemas import CLAIM_KEY


def diagnoses_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each claim's ten diagnosis columns into rows, adding the condition category where mapped."""
    tables = open_tables(spark, data_dir)
    diagnoses = categorized_diagnoses(tables.silver, tables.lookups.crosswalk)
    return diagnoses.select(
        *CLAIM_KEY, "claim_year", "slot", "icd9_code", "cc_category"
    )


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes that map to a category, and those that map only after cleaning, per claim year and slot."""
    tables = open_tables(spark, data_dir)
    uncleaned = cleaning.winning_versions(
        cleaning.mask_and_key_claims(
            tables.feed.filter(cleaning.has_required_keys()), tables.salt
        )
    )
    return coding.mapping_coverage(
        uncleaned.withColumn("claim_year", cleaning.claim_year()),
        tables.lookups.crosswalk,
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes missing from the crosswalk, with their counts and a suggested correction."""
    tables = open_tables(spark, data_dir)
    return coding.unknown_codes(tables.silver, tables.lookups.crosswalk)


def approx_frequent_diagnoses(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the most frequent diagnosis codes and their counts, for monitoring coding patterns."""
    return coding.frequent_codes(open_tables(spark, data_dir).silver, min_share)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient counts per category, by claim year and across all years."""
    tables = open_tables(spark, data_dir)
    return coding.patients_per_category(tables.silver, tables.lookups.crosswalk)


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's prevalence among scored patients, before and after hierarchy suppression."""
    tables = open_tables(spark, data_dir)
    return score_audit.prevalence(
        tables.demographics, tables.conditions, tables.lookups.weights
    )


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of active conditions that co-occur in a patient-year, with their lift."""
    return comorbidity.co_occurrence(open_tables(spark, data_dir).conditions)


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hierarchy's transitive closure and the patient-years left unsuppressed by unlisted pairs."""
    tables = open_tables(spark, data_dir)
    return comorbidity.unsuppressed_implied_pairs(
        tables.conditions, tables.lookups.hierarchy
    )
