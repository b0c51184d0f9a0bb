"""Dashboard reports over the risk score mart and over Silver claims."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    pmod,
    row_number,
    when,
    xxhash64,
)

from claimloom.functions.bands import TIER_THRESHOLDS, model_age_band, risk_tier
from claimloom.functions.measures import (
    exact_mean,
    coalesce_zero,
    safe_divide,
    sum_amounts,
    sum_points,
    integer_divide,
)
from claimloom.operators.conditions import conditions, is_active
from claimloom.operators.readmissions import LABEL
from claimloom.schemas import PATIENT, PATIENT_PAYMENT_YEAR, POINTS_TOTAL
from claimloom.session import shuffle_partitions
from claimloom.sources.lookups import Lookups

UNSCORED = "Unscored"
_SCORE = "raw_raf_score"


def _group_by_patient_year(df: DataFrame) -> GroupedData:
    return df.groupBy(PATIENT, col("claim_year").alias("payment_year"))


def yearly_score_trend(mart: DataFrame) -> DataFrame:
    """Return the patient count and mean score per payment year."""
    return mart.groupBy("payment_year").agg(
        count("*").alias("patient_count"), exact_mean(_SCORE).alias("avg_raf_score")
    )


def tier_distribution(
    mart: DataFrame, thresholds: tuple[Decimal, Decimal] = TIER_THRESHOLDS
) -> DataFrame:
    """Return the patient count, share of the year's patients and mean score per payment year and risk tier."""
    tiers = mart.groupBy(
        "payment_year", risk_tier(col(_SCORE), thresholds).alias("risk_tier")
    ).agg(count("*").alias("patient_count"), exact_mean(_SCORE).alias("avg_raf_score"))
    share = safe_divide(
        "patient_count", F.sum("patient_count").over(Window.partitionBy("payment_year"))
    )
    return tiers.select(
        "payment_year",
        "risk_tier",
        "patient_count",
        share.alias("share"),
        "avg_raf_score",
    )


def decompose_scores(mart: DataFrame) -> DataFrame:
    """Break down each payment year's scores into their demographic and disease components."""
    return mart.groupBy("payment_year").agg(
        sum_points("demographic_weight").alias("demographic_total"),
        sum_points("disease_weight").alias("disease_total"),
        sum_points(_SCORE).alias("score_total"),
        exact_mean("demographic_weight").alias("avg_demographic_weight"),
        exact_mean("disease_weight").alias("avg_disease_weight"),
        safe_divide(F.sum("disease_weight"), F.sum(_SCORE)).alias("disease_share"),
    )


def score_percentiles(mart: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate score percentiles per payment year, with a rank error of at most 0.01%."""
    estimates = percentile_approx(
        _SCORE, [percentile / 100 for percentile in percentiles], 10_000
    )
    yearly = mart.groupBy("payment_year").agg(
        count("*").alias("patient_count"), estimates.alias("scores")
    )
    score_by_percentile = map_from_arrays(lit(list(percentiles)), "scores")
    exploded = yearly.select(
        "*", explode(score_by_percentile).alias("percent_point", "approx_score")
    )
    return exploded.select(
        "payment_year", "percent_point", "patient_count", "approx_score"
    )


def highest_risk(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-scoring patients of each payment year, with their ``risk_rank``."""

    def keep_top_n(df: DataFrame, *extra_keys: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("payment_year", *extra_keys).orderBy(
                desc(_SCORE), PATIENT
            )
        )
        return df.withColumn("risk_rank", rank).filter(col("risk_rank") <= top_n)

    # Up to this threshold Spark applies the limit per task before the shuffle. Above it, pre-filter per hash bucket.
    if top_n > int(
        scored.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        scored = keep_top_n(
            scored,
            pmod(xxhash64(PATIENT), lit(shuffle_partitions(scored.sparkSession))),
        )
    return keep_top_n(scored).select(
        "payment_year", "risk_rank", PATIENT, _SCORE, "age", "sex_code"
    )


def with_case_counts(
    cohort: DataFrame, cohort_claims: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add the number of ``active_conditions`` and the ``claim_count`` to each patient-year in ``cohort``."""
    active = conditions(cohort_claims, lookups.crosswalk, lookups.hierarchy).filter(
        is_active()
    )
    for name, df in (("active_conditions", active), ("claim_count", cohort_claims)):
        counts = _group_by_patient_year(df).agg(count("*").alias(name))
        cohort = cohort.join(counts, PATIENT_PAYMENT_YEAR, "left").select(
            *cohort.columns, coalesce_zero(name).alias(name)
        )
    return cohort


def tier_transitions(
    mart: DataFrame, thresholds: tuple[Decimal, Decimal] = TIER_THRESHOLDS
) -> DataFrame:
    """Count tier transitions, including to and from ``UNSCORED``, for each pair of consecutive years in the mart."""
    year = col("payment_year")
    is_from_year = col("from_year") == year
    score_pairs = (
        mart.withColumn("from_year", explode(array(year, year - 1)))
        .groupBy(PATIENT, "from_year")
        .agg(
            F.max(when(is_from_year, col(_SCORE))).alias("from_score"),
            F.max(when(~is_from_year, col(_SCORE))).alias("to_score"),
        )
    )
    tiers = (
        coalesce(risk_tier(col(f"{prefix}_score"), thresholds), lit(UNSCORED)).alias(
            f"{prefix}_tier"
        )
        for prefix in ("from", "to")
    )
    transitions = score_pairs.groupBy("from_year", *tiers).agg(
        count("*").alias("patient_count"),
        F.sum(col("to_score") - col("from_score"))
        .cast(POINTS_TOTAL)
        .alias("score_change_total"),
    )
    has_from_year, has_to_year = (
        bool_or(col(tier) != UNSCORED).over(Window.partitionBy("from_year"))
        for tier in ("from_tier", "to_tier")
    )
    return (
        transitions.withColumn("both_years", has_from_year & has_to_year)
        .filter("both_years")
        .drop("both_years")
    )


def payments_by_decile(mart: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claim payments by payment year and score decile. Tied scores share a decile.

    Ranks are computed from each year's score histogram. Scores have three decimal places, so the
    histogram's size is bounded by the weight table rather than by the number of patients.
    """
    payments = _group_by_patient_year(claims).agg(
        F.sum("claim_payment_amount").alias("payment")
    )
    histogram = (
        mart.join(payments, PATIENT_PAYMENT_YEAR, "left")
        .groupBy("payment_year", _SCORE)
        .agg(
            count("*").alias("patients"),
            F.sum(_SCORE).alias("points"),
            F.sum("payment").alias("payment"),
        )
    )
    year_window = Window.partitionBy("payment_year")
    patients_below = F.sum("patients").over(year_window.orderBy(_SCORE)) - col(
        "patients"
    )
    decile = (
        integer_divide(10 * patients_below, F.sum("patients").over(year_window)) + 1
    )
    return (
        histogram.withColumn("decile", decile.cast("int"))
        .groupBy("payment_year", "decile")
        .agg(
            F.sum("patients").alias("patient_count"),
            F.min(_SCORE).alias("min_score"),
            F.max(_SCORE).alias("max_score"),
            safe_divide(F.sum("points"), F.sum("patients")).alias("avg_score"),
            sum_amounts("payment").alias("total_payment"),
        )
        .withColumn("avg_payment", safe_divide("total_payment", "patient_count"))
    )


def patient_year_overview(
    mart: DataFrame, claims: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add the claim count and readmission label to each scored patient-year. The label is null if it has no stay."""
    claim_counts = _group_by_patient_year(claims).agg(count("*").alias("claim_count"))
    outcomes = labels.select(PATIENT, col("claim_year").alias("payment_year"), LABEL)
    joined = mart.join(claim_counts, PATIENT_PAYMENT_YEAR, "left").join(
        outcomes, PATIENT_PAYMENT_YEAR, "left"
    )
    return joined.withColumn("claim_count", coalesce_zero("claim_count"))


def readmission_segments(
    training_set: DataFrame, thresholds: tuple[Decimal, Decimal] = TIER_THRESHOLDS
) -> DataFrame:
    """Return observed readmission rates per payment year, risk tier, age band and sex."""
    tier = risk_tier(col(_SCORE), thresholds).alias("risk_tier")
    band = model_age_band(col("age")).alias("age_band")
    return training_set.groupBy("payment_year", tier, band, "sex_code").agg(
        count("*").alias("patient_count"),
        F.sum(LABEL).alias("readmitted_count"),
        exact_mean(LABEL).alias("readmission_rate"),
    )


def yearly_claims(silver: DataFrame) -> DataFrame:
    """Summarize claims, patients, payments, adjustments and mean length of stay per claim year."""
    adjustment = when(col("is_payment_adjustment"), col("claim_payment_amount"))
    return silver.groupBy("claim_year").agg(
        count("*").alias("claim_count"),
        count_distinct(PATIENT).alias("patient_count"),
        sum_amounts("claim_payment_amount").alias("total_payment"),
        count_if("is_payment_adjustment").alias("adjustment_count"),
        sum_amounts(adjustment).alias("adjustment_total"),
        exact_mean("length_of_stay_days").alias("avg_length_of_stay"),
    )


def monthly_claims(silver: DataFrame, year: int) -> DataFrame:
    """Summarize one claim year's stays and payments by month. Reads of stored Silver are pruned to that partition."""
    return (
        silver.filter(col("claim_year") == year)
        .groupBy("claim_year", month("claim_start_date").alias("claim_month"))
        .agg(
            count("*").alias("claim_count"),
            sum_amounts("claim_payment_amount").alias("total_payment"),
            sum_amounts("primary_payer_paid_amount").alias("primary_payer_total"),
            coalesce_zero(F.sum("length_of_stay_days")).alias("total_stay_days"),
        )
    )
