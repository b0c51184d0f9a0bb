"""Tests for demographics, conditions, the HCC hierarchy and risk scoring."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom import schemas
from claimloom.operators.cleaning import silver_claims
from claimloom.operators.comorbidity import transitive_closure
from claimloom.operators.conditions import (
    conditions,
    documented_conditions,
    suppress_flags,
)
from claimloom.operators.demographics import demographics
from claimloom.operators.scoring import risk_scores
from claimloom.operators.staging import staged_beneficiaries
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


def create_demographics_df(spark, *beneficiaries):
    return demographics(
        staged_beneficiaries(create_enrollment_df(spark, *beneficiaries), SALT)
    )


def test_missing_enrollment_data_falls_back_to_defaults(spark):
    demographics_df = create_demographics_df(
        spark,
        person(year=2021, born="19561231"),
        person(year=2021, born="19561231"),
        person(year=2022, born=None, sex=None, months=None),
        person(year=2023, born="20250101", sex="2 ", months=" 11 "),
    )
    assert collect_sorted_rows(demographics_df.drop("patient_id_hash")) == [
        (2021, 65, "F", "Community", "F65_69"),
        (2022, None, "M", "Community", "M95_GT"),
        (2023, -2, "M", "New_Enrollee", "M95_GT"),
    ]


def test_conditions_count_distinct_claims_and_record_suppressing_parent(spark):
    feed = create_feed_df(
        spark,
        make_claim(
            1,
            claim_id="A",
            start="20240301",
            codes=["D2", " d2", "D3", "D178", "unknown"],
        ),
        make_claim(2, claim_id="B", start="20240201", codes=["D1", "D2"]),
        make_claim(3, claim_id="C", start="20250101", codes=["D3"]),
    )
    lookups = create_sample_lookups(spark)
    conditions_df = documented_conditions(
        silver_claims(feed, SALT), lookups.crosswalk, lookups.hierarchy
    )
    assert collect_sorted_rows(
        conditions_df, "claim_year", "cc_category", "claim_count", "suppressed_by"
    ) == [
        (2024, 1, 1, None),
        (2024, 2, 2, 1),
        (2024, 3, 1, 2),
        (2025, 3, 1, None),
    ]


def test_risk_scores_match_hand_calculated_values(spark):
    feed = create_feed_df(
        spark,
        make_claim(1, "whole chain", codes=["D1", "D2", "D3"]),
        make_claim(2, "gap in chain", codes=["D1", "D3"]),
        make_claim(3, "unweighted", codes=["D4", "D5"]),
        make_claim(4, "other years", "A", start="20230101", codes=["D1"]),
        make_claim(5, "other years", "B", start=None, codes=["D1"]),
        make_claim(6, "new enrollee", codes=["D1"]),
        make_claim(7, "not enrolled", codes=["D1"]),
    )
    demographics_df = create_demographics_df(
        spark,
        *(
            person(patient_id)
            for patient_id in ("whole chain", "gap in chain", "other years")
        ),
        person("other years", year=1900),
        person("unweighted", born="19900101"),
        person("no claims", sex="1"),
        person("new enrollee", months="11"),
    )
    expected = {
        ("whole chain", 2024): ("0.3", "1", "1.3"),
        ("gap in chain", 2024): ("0.3", "1.03", "1.33"),
        ("unweighted", 2024): ("0", "0.004", "0.004"),
        ("other years", 2024): ("0.3", "0", "0.3"),
        ("other years", 1900): ("0", "0", "0"),
        ("no claims", 2024): ("0.4", "0", "0.4"),
    }
    lookups = create_sample_lookups(spark)
    mart = risk_scores(
        demographics_df,
        conditions(silver_claims(feed, SALT), lookups.crosswalk, lookups.hierarchy),
        lookups.weights,
    )
    assert collect_sorted_rows(mart) == sorted(
        (hash_patient_id(patient_id), year, *map(Decimal, scores))
        for (patient_id, year), scores in expected.items()
    )


CATEGORIES = range(1, 7)
category_strategy = st.sampled_from(CATEGORIES)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.sets(st.tuples(category_strategy, category_strategy)))
def test_flag_suppression_matches_reference_implementation(spark, pairs):
    category_subsets = [
        {category for category in CATEGORIES if bitmask >> category & 1}
        for bitmask in range(0, 128, 2)
    ]
    schema = "patient_id_hash string, claim_year int, " + ", ".join(
        f"hcc_{category} int" for category in CATEGORIES
    )

    def make_row(documented: set, active: set) -> tuple:
        return (
            str(documented),
            2024,
            *(int(category in active) for category in CATEGORIES),
        )

    flags = create_df(
        spark,
        [make_row(documented, documented) for documented in category_subsets],
        schema,
    )
    expected = [
        make_row(
            documented,
            documented - {child for parent, child in pairs if parent in documented},
        )
        for documented in category_subsets
    ]
    assert collect_sorted_rows(
        suppress_flags(
            flags, create_df(spark, pairs, schemas.HIERARCHY), len(CATEGORIES)
        )
    ) == sorted(expected)


def test_transitive_closure_handles_long_cycle(spark):
    size = 11
    cyclic_hierarchy = create_df(
        spark,
        [(category, (category + 1) % size) for category in range(size)],
        schemas.HIERARCHY,
    )
    expected = [
        (start, end, (end - start) % size or size)
        for start in range(size)
        for end in range(size)
    ]
    assert collect_sorted_rows(transitive_closure(cyclic_hierarchy)) == expected
