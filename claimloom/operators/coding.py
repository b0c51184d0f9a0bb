"""Diagnosis coding metrics: crosswalk coverage, unmapped codes and the most frequent codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    regexp_replace,
    repeat,
    struct,
    substr,
    when,
)

from claimloom.functions.measures import safe_divide
from claimloom.functions.parsing import clean_code
from claimloom.operators.conditions import unpivot_diagnoses, scored_diagnoses
from claimloom.operators.joins import join_lookup
from claimloom.schemas import CLAIM_KEY, DIAGNOSIS_COLUMNS, PATIENT, UNDATED_YEAR
from claimloom.session import checkpointed

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14


def mapping_coverage(uncleaned_claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count codes used, codes mapped and codes mapped only after cleaning, per claim year and slot.

    Expects claims with raw diagnosis codes. They are aggregated first, so each is cleaned once per group.
    """
    raw_counts = (
        unpivot_diagnoses(uncleaned_claims)
        .groupBy("claim_year", "slot", col("icd9_code").alias("raw"))
        .count()
    )
    codes = raw_counts.withColumn("icd9_code", clean_code("raw")).filter(
        col("icd9_code") != ""
    )
    mapped_count = when(col("cc_category").isNotNull(), col("count")).otherwise(0)
    coverage = (
        join_lookup(codes, crosswalk, ["icd9_code"], "left")
        .groupBy("claim_year", "slot")
        .agg(
            F.sum("count").alias("code_count"),
            count_distinct("icd9_code").alias("distinct_codes"),
            F.sum(mapped_count).alias("mapped_count"),
            F.sum(
                when(col("raw") != col("icd9_code"), mapped_count).otherwise(0)
            ).alias("rescued_count"),
        )
    )
    return coverage.withColumn(
        "mapped_share", safe_divide("mapped_count", "code_count")
    )


def unknown_codes(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the codes missing from the crosswalk, with a suggested correction where one exists.

    The suggestion is the crosswalk code matched by stripping punctuation and restoring up to two leading zeros.
    """
    diagnoses = unpivot_diagnoses(
        claims.withColumn("codes", array(*DIAGNOSIS_COLUMNS))
    ).filter(col("icd9_code") != "")
    is_first_in_claim = array_position("codes", col("icd9_code")) == col("slot")
    unmapped = (
        join_lookup(
            diagnoses, crosswalk, ["icd9_code"], "left_anti", spread_by=CLAIM_KEY
        )
        .groupBy("icd9_code")
        .agg(
            count("*").alias("use_count"),
            count_if(is_first_in_claim).alias("claim_count"),
            count_distinct(PATIENT).alias("patient_count"),
        )
    )
    known_code = col("icd9_code")
    leading_zeros = col("zeros")
    suggestion = struct(
        known_code.alias("suggested_code"),
        col("cc_category").alias("suggested_category"),
    )
    corrections = (
        crosswalk.withColumn("zeros", explode(lit([0, 1, 2])))
        .filter(known_code.startswith(repeat(lit("0"), leading_zeros)))
        .groupBy(substr(known_code, leading_zeros + 1).alias("bare_code"))
        .agg(min_by(suggestion, leading_zeros).alias("repair"))
    )
    normalized = unmapped.withColumn(
        "bare_code", regexp_replace("icd9_code", "[^A-Z0-9]", "")
    )
    return join_lookup(normalized, corrections, ["bare_code"], "left").select(
        *unmapped.columns, "repair.*"
    )


def frequent_codes(claims: DataFrame, min_share: float) -> DataFrame:
    """Return the codes that account for at least ``min_share`` of all code occurrences.

    The counts are exact. Code cardinality is low enough for map-side aggregation, which shuffles no
    more than a frequent-items sketch would and avoids merging sketches in a single task.
    """
    counts = checkpointed(
        unpivot_diagnoses(claims)
        .filter(col("icd9_code") != "")
        .groupBy("icd9_code")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    with_total = counts.select(
        "icd9_code", total.alias("total_uses"), col("count").alias("approx_uses")
    )
    return with_total.filter(safe_divide("approx_uses", "total_uses") >= min_share)


def patients_per_category(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Estimate distinct patients per category and year, merging the yearly HLL sketches for the overall total."""
    dated_diagnoses = scored_diagnoses(claims, crosswalk).filter(
        col("claim_year") != UNDATED_YEAR
    )
    yearly = dated_diagnoses.groupBy("cc_category", "claim_year").agg(
        count("*").alias("diagnoses"),
        hll_sketch_agg(PATIENT, SKETCH_PRECISION).alias("patients"),
    )
    merged = yearly.groupingSets(
        [["cc_category", "claim_year"], ["cc_category"]], "cc_category", "claim_year"
    ).agg(
        F.sum("diagnoses").alias("diagnosis_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )
    year_label = coalesce(col("claim_year").cast("string"), lit("all")).alias(
        "year_label"
    )
    return merged.select(
        "cc_category", year_label, "diagnosis_count", "approx_patients"
    )
