"""Queries behind the population risk dashboard."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.bands import TIER_THRESHOLDS
from claimloom.operators import population
from claimloom.operators.joins import filter_by_patients
from claimloom.plans.tables import open_tables
from claimloom.schemas import PATIENT
from claimloom.session import stored


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk score by payment year."""
    return population.yearly_score_trend(open_tables(spark, data_dir).mart)


def risk_tier_distribution(
    spark: SparkSession, data_dir: str, cuts: tuple[Decimal, Decimal] = TIER_THRESHOLDS
) -> DataFrame:
    """Count patients in the Low, Medium and High risk tiers for each payment year."""
    return population.tier_distribution(open_tables(spark, data_dir).mart, cuts)


def score_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each payment year's risk scores into demographic and disease components."""
    return population.decompose_scores(open_tables(spark, data_dir).mart)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    percent_points: Sequence[int] = (5, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Return approximate score percentiles per payment year, for setting tier thresholds and monitoring drift."""
    return population.score_percentiles(
        open_tables(spark, data_dir).mart, percent_points
    )


def top_risk_patients(
    spark: SparkSession, data_dir: str, per_year: int = 100
) -> DataFrame:
    """Return the highest-risk patients in each payment year, for care management."""
    tables = open_tables(spark, data_dir).sharing_claims()
    top_patients = stored(population.highest_risk(tables.scored, per_year))
    top_patient_claims = filter_by_patients(top_patients.select(PATIENT), tables.silver)
    return population.with_case_counts(top_patients, top_patient_claims, tables.lookups)


def risk_tier_transitions(
    spark: SparkSession, data_dir: str, cuts: tuple[Decimal, Decimal] = TIER_THRESHOLDS
) -> DataFrame:
    """Summarize year-over-year tier transitions, including patients entering or leaving the scored population."""
    return population.tier_transitions(open_tables(spark, data_dir).mart, cuts)


def payment_by_risk_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk scores with actual payments by score decile and payment year."""
    tables = open_tables(spark, data_dir).sharing_claims("claim_payment_amount")
    return population.payments_by_decile(tables.mart, tables.silver)
