"""Risk scores: the weight of a demographic cell plus the weights of the year's active conditions.

Weights are decimals throughout, so every total is exact and independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from claimloom.functions.masking import pack_ids, unpack_ids
from claimloom.functions.measures import to_score_points
from claimloom.operators.conditions import is_active
from claimloom.operators.demographics import COMMUNITY, DEMOGRAPHIC_FACTOR, NEW_ENROLLEE
from claimloom.operators.joins import join_lookup
from claimloom.schemas import PATIENT_PAYMENT_YEAR, POINTS, SCORE_COLUMNS, UNDATED_YEAR

# In this inclusive range, the new-enrollee model has one cell per year of age instead of one per age band.
SINGLE_YEAR_AGES = (65, 69)


def disease_factor(category_col: str = "cc_category") -> Column:
    """Return a condition category's ``variable_code`` in the weight table."""
    return concat(lit("HCC"), col(category_col).cast("string"))


def model_weights(weights: DataFrame, model: str = COMMUNITY) -> DataFrame:
    """Return one summed ``weight`` per ``variable_code`` for ``model``. Codes are not unique across models."""
    return (
        weights.filter(col("model_type") == model)
        .groupBy("variable_code")
        .agg(F.sum("weight").alias("weight"))
    )


def with_weight(
    df: DataFrame,
    weights: DataFrame,
    factor: Column,
    name: str = "weight",
    model: str = COMMUNITY,
) -> DataFrame:
    """Add the model's weight for each row's factor as column ``name``, defaulting to 0 if there is no match."""
    lookup = model_weights(weights, model).select(
        col("variable_code").alias("_factor"), to_score_points("weight").alias(name)
    )
    weighted = join_lookup(
        df.withColumn("_factor", factor), lookup, ["_factor"], "left"
    )
    return weighted.withColumn(name, to_score_points(name)).drop("_factor")


def scored_population(demographics: DataFrame) -> DataFrame:
    """Return the patient-years eligible for a risk score: those with a full year of coverage."""
    return demographics.filter(col("model_type") == COMMUNITY)


def to_payment_year(df: DataFrame) -> DataFrame:
    """Rename ``claim_year`` to ``payment_year``, dropping undated rows because they have no payment year."""
    return df.filter(col("claim_year") != UNDATED_YEAR).withColumnRenamed(
        "claim_year", "payment_year"
    )


def scored_conditions(demographics: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return all conditions, active or suppressed, of scored patient-years."""
    patients = scored_population(demographics).hint("merge")
    return to_payment_year(conditions).join(patients, PATIENT_PAYMENT_YEAR, "left_semi")


def _score(
    demographics: DataFrame,
    conditions: DataFrame,
    weights: DataFrame,
    models: dict[str, str],
) -> DataFrame:
    """Score under several models in one pass. ``models`` maps a column prefix to a model."""
    patients = scored_population(demographics)
    active = to_payment_year(conditions).filter(is_active())
    for prefix, model in models.items():
        patients = with_weight(
            patients,
            weights,
            col(DEMOGRAPHIC_FACTOR),
            f"{prefix}demographic_weight",
            model,
        )
        active = with_weight(
            active, weights, disease_factor(), f"{prefix}weight", model
        )
    disease_weights = active.groupBy(*PATIENT_PAYMENT_YEAR).agg(
        *(
            F.sum(f"{prefix}weight").alias(f"{prefix}disease_weight")
            for prefix in models
        )
    )
    scored = patients.join(disease_weights, PATIENT_PAYMENT_YEAR, "left")
    for prefix in models:
        disease_score = to_score_points(f"{prefix}disease_weight")
        total_score = (col(f"{prefix}demographic_weight") + disease_score).cast(POINTS)
        scored = scored.withColumns(
            {
                f"{prefix}disease_weight": disease_score,
                f"{prefix}raw_raf_score": total_score,
            }
        )
    return scored


def scored_patients(
    demographics: DataFrame, conditions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return the demographics and score of every Community patient-year, with or without claims."""
    return _score(demographics, conditions, weights, {"": COMMUNITY})


def risk_scores(
    demographics: DataFrame, conditions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Build the risk score mart."""
    return scored_patients(demographics, conditions, weights).select(
        *PATIENT_PAYMENT_YEAR, *SCORE_COLUMNS
    )


def compare_models(
    demographics: DataFrame, conditions: DataFrame, weights: DataFrame, other_model: str
) -> DataFrame:
    """Compare each Community score with the score for the same factors under the weights of ``other_model``."""
    return _score(
        demographics, conditions, weights, {"": COMMUNITY, "other_": other_model}
    ).select(
        *PATIENT_PAYMENT_YEAR,
        col("raw_raf_score").alias("community_score"),
        "other_demographic_weight",
        "other_disease_weight",
        col("other_raw_raf_score").alias("other_score"),
        (col("other_raw_raf_score") - col("raw_raf_score"))
        .cast(POINTS)
        .alias("score_difference"),
    )


def new_enrollee_base_scores(demographics: DataFrame, weights: DataFrame) -> DataFrame:
    """Score enrollees without a full year of coverage, using only sex and age."""
    age = col("age")
    single_year_cell = concat("sex_code", age.cast("string"))
    cell = when(age.between(*SINGLE_YEAR_AGES), single_year_cell).otherwise(
        col(DEMOGRAPHIC_FACTOR)
    )
    enrollees = demographics.filter(col("model_type") == NEW_ENROLLEE).select(
        *PATIENT_PAYMENT_YEAR, concat(lit("NE"), cell).alias("variable_code")
    )
    return with_weight(
        enrollees, weights, col("variable_code"), "base_score", NEW_ENROLLEE
    )


def score_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Add the previous score and the score change to the current mart. Both are null for new rows."""
    previous_scores = previous.select(
        *PATIENT_PAYMENT_YEAR, col("raw_raf_score").alias("previous_raf_score")
    )
    change = (col("raw_raf_score") - col("previous_raf_score")).cast(POINTS)
    joined = pack_ids(current).join(
        pack_ids(previous_scores), PATIENT_PAYMENT_YEAR, "left"
    )
    return unpack_ids(joined).withColumn("score_change", change)
