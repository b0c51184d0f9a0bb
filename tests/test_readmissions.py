"""Tests for readmission flags, labels, chains and provider attribution."""

from datetime import date, timedelta
from decimal import Decimal

from claimloom.operators import readmissions
from claimloom.operators.cleaning import silver_claims
from tests.samples import SALT, make_claim, create_feed_df, collect_sorted_rows


def create_stays_df(spark, *date_ranges, **fields):
    """Create Silver claims for one patient with sequential claim IDs. Each extra field lists one value per claim."""
    records = [
        make_claim(
            index,
            "P1",
            f"{index:05d}",
            *date_range,
            **{name: values[index] for name, values in fields.items()},
        )
        for index, date_range in enumerate(date_ranges)
    ]
    return silver_claims(create_feed_df(spark, *records), SALT)


def test_readmission_requires_gap_of_1_to_30_days(spark):
    date_ranges = [
        ("20240101", "20240105"),
        ("20240105", "20240106"),
        ("20240107", "20240108"),
        ("20240207", "20240208"),
    ]
    flags = readmissions.flag_readmissions(
        create_stays_df(
            spark, *date_ranges, ("20240310", "20240601"), ("20240311", "20240312")
        )
    )
    gaps = [
        row[1:]
        for row in collect_sorted_rows(flags, "claim_id", "gap_days", "is_readmit")
    ]
    assert gaps == [(None, 0), (0, 0), (1, 1), (30, 1), (31, 0), (-82, 0)]


def test_readmission_is_assigned_to_its_start_year(spark):
    incomplete_date_ranges = [
        ("20250101", None),
        (None, "20240101"),
        ("19000101", "20240101"),
    ]
    claims = create_stays_df(
        spark,
        ("20231220", "20231228"),
        ("20240103", "20240104"),
        *incomplete_date_ranges,
    )
    labels = readmissions.label_patient_years(claims)
    assert collect_sorted_rows(labels.drop("patient_id_hash")) == [
        (2023, 1, 0, 0),
        (2024, 1, 1, 1),
    ]


def test_readmission_is_attributed_to_previous_provider(spark):
    date_ranges = [
        ("20240101", "20240102"),
        ("20240110", "20240111"),
        ("20240120", "20240121"),
    ]
    claims = create_stays_df(
        spark, *date_ranges, prvdr_num=["H1", "", "H2"], clm_pmt_amt=["1", "20", None]
    )
    assert collect_sorted_rows(readmissions.provider_rates(claims)) == [
        ("H1", 1, 1, 1.0, Decimal(20)),
        ("H2", 1, 0, 0.0, Decimal(0)),
        ("UNKNOWN", 1, 1, 1.0, Decimal(0)),
    ]


def test_readmission_chain_can_span_multiple_blocks(spark):
    first_chain_dates = [date(2001, 1, 1) + timedelta(2 * step) for step in range(1500)]
    second_chain_dates = [date(2020, 1, 1) + timedelta(30 * step) for step in range(3)]
    date_ranges = [
        (f"{day:%Y%m%d}",) * 2
        for day in [*first_chain_dates, date(2015, 1, 1), *second_chain_dates]
    ]
    assert collect_sorted_rows(
        readmissions.build_readmission_chains(
            create_stays_df(spark, *date_ranges)
        ).drop("patient_id_hash")
    ) == [
        ("00000", first_chain_dates[0], first_chain_dates[-1], 1499, Decimal(150_000)),
        ("01501", second_chain_dates[0], second_chain_dates[-1], 2, Decimal(300)),
    ]
