"""Tests for the cleaning rules that transform raw records into Silver rows."""

from datetime import date

from claimloom.operators.cleaning import rejected_records, silver_claims
from tests.samples import (
    SALT,
    make_claim,
    create_feed_df,
    create_df,
    hash_patient_id,
    collect_sorted_rows,
)


def test_validation_rejects_null_and_empty_keys_but_allows_spaces(spark):
    keys = [(None, "C"), ("", "C"), ("P", None), ("P", ""), (None, ""), ("  ", "  ")]
    records = [
        make_claim(feed_seq, patient, claim_id)
        for feed_seq, (patient, claim_id) in enumerate(keys)
    ]
    feed_df = create_feed_df(spark, *records, records[0])
    assert collect_sorted_rows(
        silver_claims(feed_df, SALT), "patient_id_hash", "claim_id"
    ) == [(hash_patient_id("  "), "  ")]
    assert collect_sorted_rows(
        rejected_records(feed_df, SALT),
        "feed_seq",
        "reason",
        "patient_id_hash",
        "copies",
    ) == [
        (0, "missing_patient_id", None, 2),
        (1, "missing_patient_id", None, 1),
        (2, "missing_claim_id", hash_patient_id("P"), 1),
        (3, "missing_claim_id", hash_patient_id("P"), 1),
        (4, "missing_both", None, 1),
    ]


def test_deduplicates_by_earliest_start_date_then_latest_record(spark):
    feed_df = create_feed_df(
        spark,
        make_claim(1, claim_id="earliest", start="20231230"),
        make_claim(2, claim_id="earliest", start="20240102"),
        make_claim(3, claim_id="dated"),
        make_claim(4, claim_id="dated", start=""),
        make_claim(5, claim_id="tie"),
        make_claim(6, claim_id="tie"),
        make_claim(6, claim_id="tie"),
        make_claim(7, "P2", claim_id="tie", start="bad"),
    )
    assert collect_sorted_rows(
        silver_claims(feed_df, SALT), "feed_seq", "claim_year"
    ) == [(1, 2023), (3, 2024), (6, 2024), (7, 1900)]


def test_derives_length_of_stay_and_payment_adjustment_flag(spark):
    feed_df = create_feed_df(
        spark,
        make_claim(
            1, claim_id="A", start="20240228", end="20240301", clm_pmt_amt="-0.01"
        ),
        make_claim(
            2, claim_id="B", start="20240301", end="20240228", clm_pmt_amt="-0.004"
        ),
        make_claim(3, claim_id="C", end=None, clm_pmt_amt="N/A"),
    )
    rows = collect_sorted_rows(
        silver_claims(feed_df, SALT),
        "claim_id",
        "length_of_stay_days",
        "is_payment_adjustment",
    )
    assert rows == [("A", 2, True), ("B", -2, False), ("C", None, False)]


def test_handles_missing_uppercase_numeric_and_extra_columns(spark):
    base_schema = "feed_seq bigint, DESYNPUF_ID string, CLM_ID bigint, CLM_FROM_DT bigint, ICD9_DGNS_CD_1 string"
    silver_df = silver_claims(
        create_df(
            spark,
            [(1, "P1", 77, 20240131, " v10 ", "east")],
            f"{base_schema}, ward string",
        ),
        SALT,
    )
    rows = collect_sorted_rows(
        silver_df,
        "claim_id",
        "claim_start_date",
        "icd9_dgns_cd_1",
        "icd9_prcdr_cd_10",
        "ward",
    )
    assert rows == [("77", date(2024, 1, 31), "V10", None, "east")]
    assert "desynpuf_id" not in [name.lower() for name in silver_df.columns]
