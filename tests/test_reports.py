"""Tests for reports and audits, using datasets small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from claimloom import schemas
from claimloom.ml.evaluation import threshold_curve
from claimloom.operators import (
    changes,
    coding,
    load_history,
    population,
    quality,
    score_audit,
)
from claimloom.operators.cleaning import claim_versions, silver_claims
from claimloom.operators.comorbidity import co_occurrence
from claimloom.operators.conditions import conditions
from claimloom.operators.demographics import demographics
from claimloom.operators.staging import staged_beneficiaries
from claimloom.session import stored
from tests.samples import (
    SALT,
    make_claim,
    create_enrollment_df,
    create_feed_df,
    create_df,
    hash_patient_id,
    person,
    collect_sorted_rows,
    create_sample_lookups,
)


def make_timestamp(hour: int) -> datetime:
    return datetime(2026, 1, 1, hour)


def create_timestamped_feed_df(spark, *hours: int):
    return create_feed_df(
        spark,
        *(
            make_claim(feed_seq, updated_at=make_timestamp(hour).isoformat())
            for feed_seq, hour in enumerate(hours)
        )
    )


def create_mart_df(spark, *rows: tuple):
    """Create a risk score mart from (patient, year, score) tuples. Each score includes a demographic weight of 0.5."""
    return create_df(
        spark,
        [
            (patient_id, year, D("0.5"), D(score) - D("0.5"), D(score))
            for patient_id, year, score in rows
        ],
        schemas.RISK_SCORES,
    )


def test_overlapping_runs_load_duplicates_and_miss_records_before_later_watermark(
    spark,
):
    runs = [
        (1, make_timestamp(2), make_timestamp(6), "success"),
        (2, make_timestamp(4), make_timestamp(5), "success"),
        (3, make_timestamp(7), make_timestamp(9), "failed"),
    ]
    run_log = create_df(
        spark,
        [*runs, (4, make_timestamp(10), make_timestamp(11), "success")],
        schemas.LOAD_RUNS,
    )
    feed = create_timestamped_feed_df(spark, 2, 3, 5, 6, 8, 11)
    windows = load_history.run_windows(feed, run_log)
    assert collect_sorted_rows(windows) == [
        (1, make_timestamp(2), None, 1, 1),
        (2, make_timestamp(4), None, 2, 1),
        (4, make_timestamp(10), make_timestamp(6), 1, 1),
    ]
    assert collect_sorted_rows(
        load_history.missed_records(feed, run_log), "feed_seq", "run_id"
    ) == [(2, 2), (3, 2)]


def test_record_at_watermark_counts_as_late(spark):
    late_arrivals = changes.find_late_arrivals(
        create_timestamped_feed_df(spark, 5, 3, 4, 5, 6)
    )
    assert collect_sorted_rows(late_arrivals, "feed_seq", "seconds_late") == [
        (1, 7200),
        (2, 3600),
        (3, 0),
    ]


def test_correction_is_discarded_only_when_original_has_earlier_start_date(spark):
    start_dates = [
        ("later", "20240111"),
        ("undated", None),
        ("equal", "20240110"),
        ("earlier", "20240101"),
    ]
    records = [
        make_claim(n, claim_id=claim_id) for n, (claim_id, _) in enumerate(start_dates)
    ]
    records += [
        make_claim(10 + n, claim_id=claim_id, start=start)
        for n, (claim_id, start) in enumerate(start_dates)
    ]
    discarded_corrections = quality.find_discarded_corrections(
        claim_versions(create_feed_df(spark, *records), SALT)
    )
    assert collect_sorted_rows(
        discarded_corrections, "claim_id", "kept_feed_seq", "latest_feed_seq"
    ) == [("later", 0, 10), ("undated", 1, 11)]


def test_threshold_curve_groups_tied_scores(spark):
    scores = create_df(
        spark,
        [(D(2), 1), (D(1), 1), (D(1), 0), (D(0), 0)],
        "score decimal(18,3), readmitted_30d int",
    )
    expected_curve = [
        (0, 2, 2, 0.5, 1, 1, 2 / 3),
        (1, 2, 1, 2 / 3, 1, 0.5, 0.8),
        (2, 1, 0, 1, 0.5, 0, 2 / 3),
    ]
    assert collect_sorted_rows(threshold_curve(scores, "score")) == expected_curve


def test_tied_scores_share_decile_of_lowest_rank(spark):
    mart = create_mart_df(
        spark, ("a", 2024, 1), ("b", 2024, 2), ("c", 2024, 2), ("d", 2024, 3)
    )
    payments = [("b", 2024, D(10)), ("b", 2024, D(-4)), ("d", 2023, D(99))]
    claims = create_df(
        spark,
        payments,
        "patient_id_hash string, claim_year int, claim_payment_amount decimal(18,2)",
    )
    deciles = collect_sorted_rows(
        population.payments_by_decile(mart, claims),
        "decile",
        "patient_count",
        "total_payment",
        "avg_payment",
    )
    assert deciles == [(1, 1, 0, 0), (3, 2, 6, 3), (8, 1, 0, 0)]


def test_dashboard_metrics_for_two_year_mart(spark):
    mart = create_mart_df(
        spark, ("a", 2023, "0.5"), ("b", 2023, 2), ("a", 2024, 1), ("c", 2024, 1)
    )
    assert collect_sorted_rows(population.yearly_score_trend(mart)) == [
        (2023, 2, 1.25),
        (2024, 2, 1),
    ]
    expected_tiers = [
        (2023, "High", 1, 0.5, 2),
        (2023, "Low", 1, 0.5, 0.5),
        (2024, "Medium", 2, 1, 1),
    ]
    assert collect_sorted_rows(population.tier_distribution(mart)) == expected_tiers
    assert collect_sorted_rows(population.decompose_scores(mart))[0] == (
        2023,
        1,
        1.5,
        2.5,
        0.5,
        0.75,
        0.6,
    )
    expected_transitions = [
        (2023, "High", "Unscored", 1, None),
        (2023, "Low", "Medium", 1, 0.5),
        (2023, "Unscored", "Medium", 1, None),
    ]
    assert (
        collect_sorted_rows(population.tier_transitions(mart)) == expected_transitions
    )
    top_risk_patients = population.highest_risk(
        mart.selectExpr("*", "70 AS age", "'F' AS sex_code"), 1
    )
    assert collect_sorted_rows(
        top_risk_patients, "payment_year", "patient_id_hash"
    ) == [(2023, "b"), (2024, "a")]


@pytest.fixture(scope="module")
def case(spark) -> SimpleNamespace:
    """Build a dataset where P1 has HCCs 2 and 4 in 2023, then 1, 2 (suppressed by 1) and 5 (no weight) in 2024."""
    records = [
        make_claim(1, "P1", "A", "20230301", "20230305", ["D2", "d4"]),
        make_claim(2, "P1", "B", "20240301", "20240302", ["D2", "D1", "D5"]),
        make_claim(
            3, "P1", "C", "20240201", "20240204", ["X", "D1", "X"], clm_pmt_amt="-30"
        ),
        make_claim(4, "new", "D", codes=["D.4"]),
        make_claim(5, "stranger", "E", codes=["D1"]),
        make_claim(6, "P2", "F", start=None, codes=["D1"]),
    ]
    enrollment = create_enrollment_df(
        spark, person("P1", 2023), person("P1"), person("P2"), person("new", months="3")
    )
    claims = stored(silver_claims(create_feed_df(spark, *records), SALT))
    lookups = create_sample_lookups(spark)
    demographics_df = stored(demographics(staged_beneficiaries(enrollment, SALT)))
    conditions_df = stored(conditions(claims, *lookups[:2]))
    return SimpleNamespace(
        claims=claims,
        model=lookups,
        people=demographics_df,
        found=conditions_df,
        raw=create_feed_df(spark, *records),
    )


def test_parent_condition_counts_as_recapture_of_child(case):
    gaps = score_audit.recapture_gaps(case.people, case.claims, case.model)
    assert collect_sorted_rows(gaps) == [
        (hash_patient_id("P1"), 2024, 4, 1, D("0.004"))
    ]


def test_factor_contributions_use_earliest_claim_as_evidence(case):
    factors = score_audit.factor_contributions(
        case.people, case.claims, case.model
    ).filter("payment_year = 2024")
    expected = [("F70_74", D("0.3"), None)] * 2 + [("HCC1", 1, "C"), ("HCC5", 0, "B")]
    assert (
        collect_sorted_rows(factors, "variable_code", "weight", "evidence_claim_id")
        == expected
    )


def test_reports_suppressed_points_missing_weights_and_prevalence(case):
    inputs = case.people, case.found, case.model.weights
    assert collect_sorted_rows(score_audit.suppressed_points(*inputs)) == [
        (2024, 1, 2, 1, D("0.2"))
    ]
    assert collect_sorted_rows(score_audit.missing_weights(*inputs)) == [
        (2024, "HCC5", "disease", 1)
    ]
    expected_2024 = [
        (2024, 1, 1, 1, 0.5, 1),
        (2024, 2, 1, 0, 0, 0),
        (2024, 5, 1, 1, 0.5, 0),
    ]
    assert collect_sorted_rows(score_audit.prevalence(*inputs))[2:] == expected_2024


def test_primary_diagnosis_only_scoring_misses_parent_and_leaves_child_unsuppressed(
    case,
):
    shortfall = score_audit.primary_only_shortfall(case.people, case.claims, case.model)
    assert collect_sorted_rows(shortfall)[1] == (2024, 2, D("1.6"), D("0.8"), 1, 0, 0.5)


def test_every_claim_is_scored_or_has_exclusion_reason(case):
    assert collect_sorted_rows(
        score_audit.scoring_outcomes(case.people, case.claims)
    ) == [
        (1900, "undated", 1, 1, 100),
        (2023, "scored", 1, 1, 100),
        (2024, "new_enrollee", 1, 1, 100),
        (2024, "not_enrolled", 1, 1, 100),
        (2024, "scored", 1, 2, 70),
    ]


def test_co_occurrence_excludes_suppressed_and_undated_conditions(case):
    assert collect_sorted_rows(co_occurrence(case.found)) == [
        (1, 5, 1, 2, 1, 1.5),
        (2, 4, 1, 1, 1, 3),
    ]


def test_aggregates_claims_by_year_and_month(case):
    assert collect_sorted_rows(population.yearly_claims(case.claims))[2] == (
        2024,
        4,
        3,
        270,
        1,
        -30,
        2,
    )
    assert collect_sorted_rows(population.monthly_claims(case.claims, 2024)) == [
        (2024, 1, 2, 200, 0, 4),
        (2024, 2, 1, -30, 0, 3),
        (2024, 3, 1, 100, 0, 1),
    ]


def test_reports_unknown_codes_mapping_coverage_and_frequent_codes(case):
    unknown_codes = coding.unknown_codes(case.claims, case.model.crosswalk)
    assert collect_sorted_rows(unknown_codes) == [
        ("D.4", 1, 1, 1, "D4", 4),
        ("X", 2, 1, 1, None, None),
    ]
    coverage = coding.mapping_coverage(
        case.raw.selectExpr("*", "2024 AS claim_year"), case.model.crosswalk
    )
    assert collect_sorted_rows(coverage) == [
        (2024, 1, 6, 4, 4, 0, 4 / 6),
        (2024, 2, 3, 2, 3, 1, 1),
        (2024, 3, 2, 2, 1, 0, 0.5),
    ]
    assert collect_sorted_rows(coding.frequent_codes(case.claims, 0.2)) == [
        ("D1", 11, 4)
    ]
