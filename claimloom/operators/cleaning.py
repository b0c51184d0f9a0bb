"""Transform raw claim records into Silver: validate, mask, cast and deduplicate."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from claimloom.functions.masking import redacted_salt_column, mask_id
from claimloom.functions.parsing import (
    clean_code,
    is_non_empty,
    parse_date,
    parse_money,
)
from claimloom.operators.joins import is_small_input, split_duplicate_candidates
from claimloom.schemas import (
    ARRIVAL,
    CLAIM_FIELDS,
    CLAIM_KEY,
    CODE_COLUMNS,
    PATIENT,
    UNDATED_YEAR,
    extra_field_names,
    quoted,
)
from claimloom.session import Materializer

log = logging.getLogger(__name__)

# Maps feed field names to their more readable Silver column names.
SILVER_NAMES = {
    "clm_id": "claim_id",
    "clm_from_dt": "claim_start_date",
    "clm_thru_dt": "claim_end_date",
    "clm_pmt_amt": "claim_payment_amount",
    "nch_prmry_pyr_clm_pd_amt": "primary_payer_paid_amount",
    "clm_utlzn_day_cnt": "utilization_days",
}


def normalize_claim_schema(records: DataFrame) -> DataFrame:
    """Lowercase column names and cast claim fields to string, adding missing ones as null. Other columns are kept."""
    source_columns = {name.lower(): quoted(name) for name in records.columns}
    other_columns = [
        column for name, column in source_columns.items() if name not in CLAIM_FIELDS
    ]
    default_feed_seq = (
        [] if "feed_seq" in source_columns else ["CAST(NULL AS BIGINT) AS feed_seq"]
    )
    claim_columns = [
        f"CAST({source_columns.get(name, 'NULL')} AS STRING) AS {name}"
        for name in CLAIM_FIELDS
    ]
    return records.selectExpr(*default_feed_seq, *other_columns, *claim_columns)


def without_fields(records: DataFrame, excluded_fields: Sequence[str]) -> DataFrame:
    """Drop the given extra fields, logging which extra fields reach Silver unmasked and which are dropped."""
    if reserved_fields := sorted(
        set(excluded_fields) - set(extra_field_names(excluded_fields))
    ):
        raise ValueError(
            f"only further fields can be left out, not {', '.join(reserved_fields)}"
        )
    extra = set(extra_field_names(records.columns)) - {ARRIVAL}
    excluded = {name.lower() for name in excluded_fields}
    if extra:
        log.info(
            "Further fields that reach Silver: %s; left out: %s",
            sorted(extra - excluded),
            sorted(extra & excluded),
        )
    return records.drop(*(extra & excluded))


def has_required_keys() -> Column:
    """Check that a raw record has both a claim id and a patient id."""
    return is_non_empty(col("clm_id")) & is_non_empty(col("desynpuf_id"))


def claim_year() -> Column:
    """Return the year of the claim's start date, or ``UNDATED_YEAR`` if the date is null."""
    return coalesce(year("claim_start_date"), lit(UNDATED_YEAR))


def mask_and_key_claims(records: DataFrame, salt: str) -> DataFrame:
    """Prepare records for deduplication: mask the patient id, rename columns and parse the start date.

    This runs before any shuffle so that raw patient ids are never written to an executor's disk.
    """
    masked_id = mask_id(
        col("desynpuf_id"), redacted_salt_column(records.sparkSession, salt)
    ).alias(PATIENT)
    other_columns = [
        quoted(name)
        for name in records.columns
        if name not in ("desynpuf_id", "clm_id")
    ]
    renamed = records.select(masked_id, "clm_id", *other_columns).withColumnsRenamed(
        SILVER_NAMES
    )
    return renamed.withColumn("claim_start_date", parse_date(col("claim_start_date")))


def standardize_claims(claims: DataFrame) -> DataFrame:
    """Parse the remaining fields of masked, keyed claims, clean their codes and add derived columns."""
    typed = claims.withColumns(
        {
            "claim_end_date": parse_date(col("claim_end_date")),
            **{
                name: parse_money(col(name))
                for name in ("claim_payment_amount", "primary_payer_paid_amount")
            },
            **{name: clean_code(name) for name in CODE_COLUMNS},
        }
    )
    return typed.withColumns(
        {
            "length_of_stay_days": datediff("claim_end_date", "claim_start_date"),
            "is_payment_adjustment": coalesce(
                col("claim_payment_amount") < 0, lit(False)
            ),
            "claim_year": claim_year(),
        }
    )


def version_ranking_columns(claims: DataFrame) -> list[Column]:
    """Return the descending sort keys for a claim's versions: earliest start (nulls last), then latest arrival."""
    negated_start_date = (-unix_date("claim_start_date")).alias("earliness")
    return [
        negated_start_date,
        *(col(name) for name in ("feed_seq", ARRIVAL) if name in claims.columns),
    ]


def _with_key_hash(claims: DataFrame) -> DataFrame:
    """Add a hash of the claim key. Sorting by it first stays fast even when one patient has most of the claims.

    The hash must be a column: Spark doesn't push filters below a window partitioned by an expression.
    """
    return claims.withColumn("_key_hash", xxhash64(*CLAIM_KEY))


def winning_versions(claims: DataFrame) -> DataFrame:
    """Deduplicate claims, keeping the top-ranked version per patient and claim id.

    Spark also applies the rank-1 filter before the shuffle, so each input task emits at most one row
    per claim, regardless of the number of duplicates. Columns unused downstream are pruned from the scan.
    """
    sort_order = (column.desc() for column in version_ranking_columns(claims))
    rank = row_number().over(
        Window.partitionBy("_key_hash", *CLAIM_KEY).orderBy(*sort_order)
    )
    return (
        _with_key_hash(claims)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_key_hash", "_rank")
    )


def tally_versions(claims: DataFrame, *tallies: Column) -> DataFrame:
    """Deduplicate like ``winning_versions``, adding aggregates computed over all versions of each claim."""
    version = struct(
        *(quoted(name) for name in claims.columns if name not in CLAIM_KEY)
    )
    top_version = max_by(version, struct(*version_ranking_columns(claims))).alias(
        "_winner"
    )
    aggregated = (
        _with_key_hash(claims)
        .groupBy("_key_hash", *CLAIM_KEY)
        .agg(top_version, *tallies)
    )
    return aggregated.select("*", "_winner.*").drop("_key_hash", "_winner")


def claim_versions(records: DataFrame, salt: str) -> DataFrame:
    """Mask and standardize every record that has the required keys, without deduplicating."""
    return standardize_claims(
        mask_and_key_claims(
            normalize_claim_schema(records).filter(has_required_keys()), salt
        )
    )


def silver_claims(
    records: DataFrame, salt: str, materialize: Materializer | None = None
) -> DataFrame:
    """Build Silver claims from raw records. Keys are validated first, or keyless records would count as duplicates.

    With ``materialize``, a large input is scanned three times so that only potential duplicates are shuffled.
    """
    versions = mask_and_key_claims(
        normalize_claim_schema(records).filter(has_required_keys()), salt
    )
    if materialize is None or is_small_input(records):
        return standardize_claims(winning_versions(versions))
    duplicate_candidates, unique_claims = split_duplicate_candidates(
        versions, CLAIM_KEY, materialize
    )
    return standardize_claims(
        winning_versions(duplicate_candidates).unionByName(unique_claims)
    )


def rejected_records(records: DataFrame, salt: str) -> DataFrame:
    """Return the distinct records that lack a required key, with the rejection reason and number of occurrences."""
    has_claim = is_non_empty(col("clm_id"))
    has_patient = is_non_empty(col("desynpuf_id"))
    reason = (
        when(has_claim, "missing_patient_id")
        .when(has_patient, "missing_claim_id")
        .otherwise("missing_both")
    )
    masked_id = when(
        has_patient,
        mask_id(col("desynpuf_id"), redacted_salt_column(records.sparkSession, salt)),
    )
    rejected = normalize_claim_schema(records).filter(~has_required_keys())
    with_reason = rejected.select(
        "feed_seq",
        reason.alias("reason"),
        col("clm_id").alias("claim_id"),
        masked_id.alias(PATIENT),
        "updated_at",
    )
    return with_reason.groupBy(*with_reason.columns).agg(count("*").alias("copies"))
