"""Derive age, sex, scoring model and demographic factor for each beneficiary and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, when, year

from claimloom.functions.bands import demographic_cell
from claimloom.schemas import PATIENT, PATIENT_PAYMENT_YEAR

COMMUNITY = "Community"
NEW_ENROLLEE = "New_Enrollee"
DEMOGRAPHIC_FACTOR = "base_demographic_variable_code"

# Sex codes used in the enrollment files, and the number of coverage months in a full year.
MALE, FEMALE = "1", "2"
FULL_YEAR_MONTHS = 12


def _assign_cohorts(beneficiaries: DataFrame) -> DataFrame:
    """Assign a model and demographic factor per beneficiary and year, keeping the inputs to the assignment.

    Rows with the same beneficiary and year are duplicates. Grouping by only those two keys leaves the
    result partitioned for the join with conditions.
    """
    sex = col("bene_sex_ident_cd")
    patient_years = beneficiaries.groupBy(
        PATIENT, col("file_year").alias("payment_year")
    ).agg(
        F.max(col("file_year") - year("bene_birth_dt")).alias("age"),
        F.max(when(sex.isin(MALE, FEMALE), sex == FEMALE)).alias("is_female"),
        F.max("bene_smi_cvrage_tot_mons").alias("months"),
    )
    sex_code = when(col("is_female"), "F").otherwise("M")
    return patient_years.withColumns(
        {
            "sex_code": sex_code,
            "model_type": when(
                col("months") < FULL_YEAR_MONTHS, NEW_ENROLLEE
            ).otherwise(COMMUNITY),
            DEMOGRAPHIC_FACTOR: concat(sex_code, demographic_cell(col("age"))),
        }
    )


def demographics(beneficiaries: DataFrame) -> DataFrame:
    """Derive demographics from staged beneficiaries.

    Age is the file year minus the birth year. Unknown sex defaults to male, unknown coverage to a full
    year, and unknown age to the oldest demographic cell.
    """
    return _assign_cohorts(beneficiaries).select(
        *PATIENT_PAYMENT_YEAR, "age", "sex_code", "model_type", DEMOGRAPHIC_FACTOR
    )


def routing_summary(beneficiaries: DataFrame) -> DataFrame:
    """Count beneficiaries per year, model and demographic cell, and how many were defaulted due to missing data."""
    return (
        _assign_cohorts(beneficiaries)
        .groupBy("payment_year", "model_type", DEMOGRAPHIC_FACTOR)
        .agg(
            count("*").alias("patient_count"),
            count_if(col("age").isNull() | (col("age") < 0)).alias("unknown_age_count"),
            count_if(col("is_female").isNull()).alias("unknown_sex_count"),
            count_if(col("months").isNull()).alias("unknown_coverage_count"),
        )
    )
