"""Data quality and risk score audit queries."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import quality, score_audit
from claimloom.operators.cleaning import claim_versions
from claimloom.operators.demographics import routing_summary
from claimloom.plans.tables import open_tables, create_scratch_lake


def gold_not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four not-null tests on patient ids that gate the Gold build."""
    tables = open_tables(spark, data_dir)
    return quality.patient_id_tests(tables.silver, tables.enrollment, tables.salt)


def mart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart to a scratch lake, then profile the stored table and check that score components add up."""
    mart = create_scratch_lake(spark).gold.store(
        "patient_risk_scores", open_tables(spark, data_dir).mart
    )
    return quality.profile_mart(mart)


def masked_join_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the masked patient ids that match between claims and enrollment, to detect a salt mismatch."""
    tables = open_tables(spark, data_dir)
    return quality.join_overlap(tables.silver, tables.beneficiaries)


def duplicate_claims_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or undated claims, with the version kept after deduplication."""
    tables = open_tables(spark, data_dir)
    return quality.audit_duplicates(claim_versions(tables.feed, tables.salt))


def discarded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections that Silver drops because an older version of the claim has an earlier start date."""
    tables = open_tables(spark, data_dir)
    return quality.find_discarded_corrections(claim_versions(tables.feed, tables.salt))


def claim_scoring_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver with the mart, totaling scored claims and payments, and excluded ones by reason."""
    tables = open_tables(spark, data_dir)
    return score_audit.scoring_outcomes(tables.demographics, tables.silver)


def typed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw date and numeric field, counting the values that parse to null."""
    tables = open_tables(spark, data_dir)
    claims = quality.profile_fields(
        "inpatient_claims", tables.feed, quality.CLAIM_PARSERS
    )
    return claims.union(
        quality.profile_fields(
            "beneficiary_summary", tables.enrollment, quality.ENROLLMENT_PARSERS
        )
    )


def missing_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors of scored patients that are missing from the weight table and therefore score 0."""
    tables = open_tables(spark, data_dir)
    return score_audit.missing_weights(
        tables.demographics, tables.conditions, tables.lookups.weights
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each score by factor, tracing each disease factor to a supporting claim."""
    tables = open_tables(spark, data_dir)
    return score_audit.factor_contributions(
        tables.demographics, tables.silver, tables.lookups
    )


def suppression_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient count and the weight suppressed by each hierarchy pair to prevent double counting."""
    tables = open_tables(spark, data_dir)
    return score_audit.suppressed_points(
        tables.demographics, tables.conditions, tables.lookups.weights
    )


def primary_diagnosis_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the risk that would be missed by scoring only the primary diagnosis."""
    tables = open_tables(spark, data_dir)
    return score_audit.primary_only_shortfall(
        tables.demographics, tables.silver, tables.lookups
    )


def condition_recapture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored patients' prior-year conditions that no current-year claim recaptures."""
    tables = open_tables(spark, data_dir)
    return score_audit.recapture_gaps(
        tables.demographics, tables.silver, tables.lookups
    )


def cohort_routing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrollees routed to each model and demographic cell, and those defaulted because of missing data."""
    return routing_summary(open_tables(spark, data_dir).beneficiaries)
