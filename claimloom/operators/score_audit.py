"""Risk score audits: attribute scores to their factors and find uncaptured risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from claimloom.functions.measures import (
    coalesce_zero,
    safe_divide,
    sum_amounts,
    sum_points,
)
from claimloom.operators.conditions import (
    explode_condition_sets,
    aggregate_conditions,
    documented_conditions,
    is_active,
    scored_diagnoses,
)
from claimloom.operators.demographics import DEMOGRAPHIC_FACTOR, NEW_ENROLLEE
from claimloom.operators.scoring import (
    to_payment_year,
    disease_factor,
    model_weights,
    scored_conditions,
    scored_population,
    with_weight,
)
from claimloom.schemas import (
    PATIENT_CLAIM_YEAR,
    PATIENT_PAYMENT_YEAR,
    POINTS_TOTAL,
    UNDATED_YEAR,
)
from claimloom.sources.lookups import Lookups


def _factors(
    demographics: DataFrame, conditions: DataFrame, *condition_cols: str
) -> DataFrame:
    """Return one row per scored patient-year and factor. ``condition_cols`` are null on demographic rows."""
    grouped = (
        to_payment_year(conditions).filter(is_active()).groupBy(*PATIENT_PAYMENT_YEAR)
    )
    active_conditions = grouped.agg(
        collect_list(struct("cc_category", *condition_cols)).alias("active")
    )
    patients = scored_population(demographics).join(
        active_conditions, PATIENT_PAYMENT_YEAR, "left"
    )
    factor_structs = concat(array(lit(None)), coalesce("active", array()))
    is_disease = col("cc_category").isNotNull()
    return patients.select(
        *PATIENT_PAYMENT_YEAR, DEMOGRAPHIC_FACTOR, inline(factor_structs)
    ).withColumns(
        {
            "variable_code": coalesce(disease_factor(), DEMOGRAPHIC_FACTOR),
            "factor_kind": when(is_disease, "disease").otherwise("demographic"),
        }
    )


def factor_contributions(
    demographics: DataFrame, claims: DataFrame, lookups: Lookups
) -> DataFrame:
    """Break down each score by factor, with the earliest supporting claim and diagnosis code for disease factors."""
    evidence = F.min(struct("claim_start_date", "claim_id", "slot", "icd9_code")).alias(
        "evidence"
    )
    conditions = aggregate_conditions(
        claims, lookups.crosswalk, lookups.hierarchy, evidence
    )
    factors = _factors(demographics, conditions, "evidence")
    return with_weight(factors, lookups.weights, col("variable_code")).select(
        *PATIENT_PAYMENT_YEAR,
        "variable_code",
        "factor_kind",
        "weight",
        col("evidence.claim_id").alias("evidence_claim_id"),
        col("evidence.icd9_code").alias("evidence_code"),
    )


def missing_weights(
    demographics: DataFrame, conditions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return the factors of scored patients that are missing from the weight table."""
    grouped = _factors(demographics, conditions).groupBy(
        "payment_year", "variable_code", "factor_kind"
    )
    factor_counts = grouped.agg(count("*").alias("patient_count"))
    return factor_counts.join(
        model_weights(weights), "variable_code", "left_anti"
    ).select(*factor_counts.columns)


def prevalence(
    demographics: DataFrame, conditions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return diagnosed and active patient counts, prevalence and total weight per year and condition category."""
    patients = scored_population(demographics).join(
        to_payment_year(conditions), PATIENT_PAYMENT_YEAR, "left"
    )
    # Count each patient once, under their lowest category or null, so a year's counts sum to its population.
    is_min_category = col("cc_category").eqNullSafe(array_min("shown"))
    counts = patients.groupBy("payment_year", "cc_category").agg(
        count("*").alias("diagnosed_patients"),
        count_if(is_active()).alias("active_patients"),
        count_if(is_min_category).alias("own_patients"),
    )
    population = F.sum("own_patients").over(Window.partitionBy("payment_year"))
    rates = counts.withColumn(
        "prevalence", safe_divide("active_patients", population)
    ).dropna(subset="cc_category")
    weight_total = (col("active_patients").cast("decimal(18,0)") * col("weight")).cast(
        POINTS_TOTAL
    )
    weighted = with_weight(rates, weights, disease_factor()).withColumn(
        "weight_total", weight_total
    )
    return weighted.drop("own_patients", "weight")


def suppressed_points(
    demographics: DataFrame, conditions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return the patient count and the weight suppressed to prevent double counting, per year and hierarchy pair."""
    suppressed = with_weight(
        scored_conditions(demographics, conditions).filter(~is_active()),
        weights,
        disease_factor(),
    )
    hierarchy_pair = col("suppressed_by").alias("parent_hcc"), col("cc_category").alias(
        "excluded_hcc"
    )
    return suppressed.groupBy("payment_year", *hierarchy_pair).agg(
        count("*").alias("patient_count"), sum_points("weight").alias("weight_removed")
    )


def primary_only_shortfall(
    demographics: DataFrame, claims: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compare each year's scores from all ten diagnoses with those from the primary diagnosis alone."""
    primary_category = when(col("slot") == 1, col("cc_category"))
    variants = array(
        struct(lit("full").alias("reading"), collect_set("cc_category").alias("shown")),
        struct(
            lit("primary").alias("reading"),
            collect_set(primary_category).alias("shown"),
        ),
    )
    cc_sets = (
        scored_diagnoses(claims, lookups.crosswalk)
        .groupBy(*PATIENT_CLAIM_YEAR)
        .agg(variants.alias("readings"))
    )
    conditions = explode_condition_sets(
        cc_sets.select(*PATIENT_CLAIM_YEAR, inline("readings")), lookups.hierarchy
    )
    active = with_weight(
        to_payment_year(conditions).filter(is_active()),
        lookups.weights,
        disease_factor(),
    )
    disease_weights = active.groupBy(*PATIENT_PAYMENT_YEAR).agg(
        *(
            F.sum(when(col("reading") == name, col("weight"))).alias(name)
            for name in ("full", "primary")
        )
    )
    patients = with_weight(
        scored_population(demographics), lookups.weights, col(DEMOGRAPHIC_FACTOR)
    )
    full_score, primary_score = (
        col("weight") + coalesce_zero(name) for name in ("full", "primary")
    )
    totals = (
        patients.join(disease_weights, PATIENT_PAYMENT_YEAR, "left")
        .groupBy("payment_year")
        .agg(
            count("*").alias("patient_count"),
            sum_points(full_score).alias("full_total"),
            sum_points(primary_score).alias("primary_only_total"),
            count_if(primary_score < full_score).alias("lower_count"),
            count_if(primary_score > full_score).alias("higher_count"),
        )
    )
    return totals.withColumn(
        "missed_share",
        safe_divide(col("full_total") - col("primary_only_total"), "full_total"),
    )


def recapture_gaps(
    demographics: DataFrame, claims: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return prior-year active conditions with no current-year claim for the same or a more severe category."""
    documented = to_payment_year(
        documented_conditions(claims, lookups.crosswalk, lookups.hierarchy)
    )
    # Emit each condition for its own year and, if active, again as an expected condition for the next year.
    exploded = documented.withColumn(
        "years_on", explode(sequence(lit(0), is_active().cast("int")))
    )
    is_expected = col("years_on") == 1
    expected_condition = struct(
        "cc_category", "parents", col("claim_count").alias("prior_claim_count")
    )
    patient_years = (
        exploded.withColumn("payment_year", col("payment_year") + col("years_on"))
        .groupBy(*PATIENT_PAYMENT_YEAR)
        .agg(
            collect_list(when(~is_expected, col("cc_category"))).alias("shown"),
            collect_list(when(is_expected, expected_condition)).alias("expected"),
        )
    )
    scored = patient_years.join(
        scored_population(demographics).hint("merge"), PATIENT_PAYMENT_YEAR
    )
    recapture_categories = array_append(
        coalesce("parents", array()), col("cc_category")
    )
    gaps = (
        scored.select(*PATIENT_PAYMENT_YEAR, "shown", inline("expected"))
        .filter(~arrays_overlap("shown", recapture_categories))
        .drop("shown", "parents")
    )
    return with_weight(gaps, lookups.weights, disease_factor(), "weight_at_stake")


def scoring_outcomes(demographics: DataFrame, claims: DataFrame) -> DataFrame:
    """Summarize patients, claims and payments per claim year and outcome: scored, or the reason for exclusion."""
    claim_totals = claims.groupBy(*PATIENT_CLAIM_YEAR).agg(
        count("*").alias("claims"), F.sum("claim_payment_amount").alias("payment")
    )
    outcome = (
        when(col("claim_year") == UNDATED_YEAR, "undated")
        .when(col("model_type").isNull(), "not_enrolled")
        .when(col("model_type") == NEW_ENROLLEE, "new_enrollee")
        .otherwise("scored")
    )
    patients = demographics.withColumnRenamed("payment_year", "claim_year").hint(
        "merge"
    )
    joined = claim_totals.join(patients, PATIENT_CLAIM_YEAR, "left")
    return joined.groupBy("claim_year", outcome.alias("outcome")).agg(
        count("*").alias("patient_count"),
        F.sum("claims").alias("claim_count"),
        sum_amounts("payment").alias("total_payment"),
    )
