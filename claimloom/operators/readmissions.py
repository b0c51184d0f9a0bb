"""Readmission detection: stays that begin 1 to 30 days after the same patient's previous discharge.

A placeholder patient id can account for a large share of all claims. To avoid this skew, nothing
here puts all of a patient's stays in a single window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lag,
    posexplode,
    struct,
    when,
)

from claimloom.functions.measures import safe_divide, sum_amounts
from claimloom.functions.parsing import is_non_empty
from claimloom.operators.ordering import with_lag
from claimloom.schemas import (
    CLAIM_KEY,
    PATIENT,
    PATIENT_CLAIM_YEAR,
    PATIENT_PAYMENT_YEAR,
    SCORE_COLUMNS,
    UNDATED_YEAR,
)

# Minimum and maximum days from a discharge to a readmission, inclusive.
READMISSION_DAYS = (1, 30)
LABEL = "readmitted_30d"
UNKNOWN_PROVIDER = "UNKNOWN"

STAY_COLUMNS = [*CLAIM_KEY, "claim_year", "claim_start_date", "claim_end_date"]
_STAY_ORDER = ["claim_start_date", "claim_end_date", "claim_id"]


def _is_readmit(discharge_date: Column | str) -> Column:
    """Return 1 if the stay begins within ``READMISSION_DAYS`` after ``discharge_date``; 0 if not, or if it is null."""
    return when(
        datediff("claim_start_date", discharge_date).between(*READMISSION_DAYS), 1
    ).otherwise(0)


def dated_stays(claims: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the claims eligible for readmission analysis: those with both dates and a valid claim year."""
    stays = claims.select(*STAY_COLUMNS, *extra_cols).dropna(
        subset=["claim_start_date", "claim_end_date"]
    )
    return stays.filter(col("claim_year") != UNDATED_YEAR)


def _with_readmit_flag(stays: DataFrame, **lag_cols: str) -> DataFrame:
    lagged = with_lag(
        stays,
        by=[PATIENT],
        order=_STAY_ORDER,
        prev_end_date="claim_end_date",
        **lag_cols
    )
    return lagged.withColumn("is_readmit", _is_readmit("prev_end_date"))


def flag_readmissions(claims: DataFrame) -> DataFrame:
    """Flag readmissions by comparing each dated stay with the patient's previous stay.

    Stays are ordered by start date, end date and claim id across all years.
    """
    gap_days = datediff("claim_start_date", "prev_end_date").alias("gap_days")
    flagged = _with_readmit_flag(dated_stays(claims), prev_claim_id="claim_id")
    return flagged.select(
        *STAY_COLUMNS, "prev_claim_id", "prev_end_date", gap_days, "is_readmit"
    )


def label_patient_years(claims: DataFrame) -> DataFrame:
    """Return the stay count, readmission count and binary label of every patient-year with a dated stay.

    The counts match ``flag_readmissions``, but stays are pre-aggregated to one row per patient and
    start date, so a window partition is bounded by the number of calendar days. A date's first stay
    is compared with the latest discharge of the previous start date; its other stays are compared
    with each of that date's own discharges except the latest.
    """
    daily_stays = (
        dated_stays(claims)
        .groupBy(*PATIENT_CLAIM_YEAR, "claim_start_date")
        .agg(
            count("*").alias("stays"),
            F.max("claim_end_date").alias("last_end"),
            F.sum(_is_readmit("claim_end_date")).alias("after_own_ends"),
        )
    )
    previous_end = lag("last_end").over(
        Window.partitionBy(PATIENT).orderBy("claim_start_date")
    )
    readmissions = (
        _is_readmit("previous_end") + col("after_own_ends") - _is_readmit("last_end")
    )
    return (
        daily_stays.withColumn("previous_end", previous_end)
        .groupBy(*PATIENT_CLAIM_YEAR)
        .agg(
            F.sum("stays").alias("stay_count"),
            F.sum(readmissions).alias("readmission_count"),
        )
        .withColumn(LABEL, (col("readmission_count") > 0).cast("int"))
    )


def training_set(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Join scored patient-years to their labels. Patient-years without a stay have no label and are dropped.

    Neither side may be broadcast: Spark badly underestimates the size of a few columns read from wide, compressed files.
    """
    labelled = scored.join(
        labels.withColumnRenamed("claim_year", "payment_year").hint("merge"),
        PATIENT_PAYMENT_YEAR,
    )
    return labelled.select(
        *PATIENT_PAYMENT_YEAR, *SCORE_COLUMNS, "age", "sex_code", LABEL
    )


def provider_rates(claims: DataFrame) -> DataFrame:
    """Return the readmission rate per discharging provider, counting readmissions to any provider."""
    provider = when(is_non_empty(col("prvdr_num")), col("prvdr_num")).otherwise(
        UNKNOWN_PROVIDER
    )
    stays = _with_readmit_flag(
        dated_stays(claims, provider.alias("provider"), "claim_payment_amount"),
        prev_provider="provider",
    )
    # Each stay counts as a discharge for its own provider. A readmission is also attributed to the previous provider.
    attributed_providers = F.slice(
        array("provider", "prev_provider"), 1, col("is_readmit") + 1
    )
    attributions = stays.select(
        "claim_payment_amount",
        posexplode(attributed_providers).alias("role", "prvdr_num"),
    )
    is_readmission = col("role") == 1
    return attributions.groupBy("prvdr_num").agg(
        count_if(~is_readmission).alias("discharge_count"),
        count_if(is_readmission).alias("readmission_count"),
        safe_divide(count_if(is_readmission), count_if(~is_readmission)).alias(
            "readmission_rate"
        ),
        sum_amounts(when(is_readmission, col("claim_payment_amount"))).alias(
            "readmission_payment"
        ),
    )


def build_readmission_chains(claims: DataFrame) -> DataFrame:
    """Return each chain of consecutive readmissions with its index admission, length and total payment.

    Chain segments are first aggregated within each block of a patient's stays. Only segments at a block
    boundary can belong to a longer chain, so only those share a window partition to be merged.
    """
    stays = _with_readmit_flag(dated_stays(claims, "claim_payment_amount"))
    block_window = (
        Window.partitionBy(PATIENT, "block")
        .orderBy(*_STAY_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = (
        stays.withColumn("piece", F.sum(1 - col("is_readmit")).over(block_window))
        .groupBy(PATIENT, "block", "piece")
        .agg(
            F.min(struct(*_STAY_ORDER)).alias("first"),
            F.max(struct(*_STAY_ORDER)).alias("last"),
            F.sum("is_readmit").alias("readmissions"),
            F.sum("claim_payment_amount").alias("payment"),
            bool_or("closes_block").alias("closes_block"),
        )
    )
    is_continuation = col("piece") == 0
    is_boundary = is_continuation | col("closes_block")
    candidates = segments.filter(is_boundary | (col("readmissions") > 0))
    boundary_window = Window.partitionBy(PATIENT, "inner_piece").orderBy(
        "block", "piece"
    )
    return (
        candidates.withColumn(
            "inner_piece", when(~is_boundary, struct("block", "piece"))
        )
        .withColumn("run", count_if(~is_continuation).over(boundary_window))
        .groupBy(PATIENT, "inner_piece", "run")
        .agg(
            F.min("first")["claim_id"].alias("index_claim_id"),
            F.min("first")["claim_start_date"].alias("chain_start_date"),
            F.max("last")["claim_end_date"].alias("chain_end_date"),
            F.sum("readmissions").alias("readmission_count"),
            sum_amounts("payment").alias("total_payment"),
        )
        .filter(col("readmission_count") > 0)
        .drop("inner_piece", "run")
    )
