"""Staging views: the typed projections of claims and enrollment that the Gold models read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.functions.masking import redacted_salt_column, mask_id
from claimloom.functions.parsing import parse_date, parse_integer
from claimloom.schemas import DIAGNOSIS_COLUMNS, PATIENT


def staged_claims(silver: DataFrame) -> DataFrame:
    """Select the keys, dates, diagnoses and payment of every Silver claim. Patient ids are already masked."""
    payment = col("claim_payment_amount").cast("double")
    return silver.select(
        "claim_id",
        PATIENT,
        "claim_year",
        "claim_start_date",
        "claim_end_date",
        *DIAGNOSIS_COLUMNS,
        payment,
    )


def staged_beneficiaries(
    enrollment: DataFrame, salt: str, *passthrough_cols: str
) -> DataFrame:
    """Select the scoring fields and ``passthrough_cols`` of every enrollment row, masking ids the same way as claims."""
    return enrollment.select(
        mask_id(
            col("desynpuf_id"), redacted_salt_column(enrollment.sparkSession, salt)
        ).alias(PATIENT),
        "file_year",
        parse_date(col("bene_birth_dt")).alias("bene_birth_dt"),
        "bene_sex_ident_cd",
        parse_integer(col("bene_smi_cvrage_tot_mons")).alias(
            "bene_smi_cvrage_tot_mons"
        ),
        *passthrough_cols,
    )
