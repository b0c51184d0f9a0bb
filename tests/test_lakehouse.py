"""End-to-end lakehouse tests covering builds, crash recovery, queries and salt rotation."""

import shutil
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from claimloom.jobs import lakehouse
from claimloom.jobs.compaction import compact
from claimloom.jobs.gold import SCORING_TABLES, build_gold, write_labels
from claimloom.jobs.lakehouse import run_lakehouse
from claimloom.jobs.rotation import rotate_salt
from claimloom.jobs.silver import merge_records
from claimloom.operators import quality
from claimloom.operators.staging import staged_beneficiaries
from claimloom.plans import audits, dashboards
from claimloom.plans.tables import SALT_SETTING
from claimloom.sources import files
from claimloom.sources.files import move_folder
from claimloom.sources.lake import Gold, Lake, silver_table
from tests.samples import (
    SALT,
    make_claim,
    list_data_files,
    create_enrollment_df,
    create_feed_df,
    hash_patient_id,
    person,
    collect_sorted_rows,
    setting,
    create_sample_lookups,
)
from tests.stops import SimulatedCrash, run_with_crash_at_write

SICK, WELL = "RAW-ID-SICK", "RAW-ID-WELL"
FIRST_CLAIM = make_claim(1, SICK, "A", "20240101", "20240105", ["D2"])
SECOND_CLAIM = make_claim(2, SICK, "B", "20240120", "20240121", ["D1"])
ENROLLMENT_RECORDS = [person(SICK), person(SICK), person(WELL), person(WELL, 2025)]
NEW_SALT = "another-salt-made-up-for-tests"


def run_pipeline(lake: Lake, run_id: str, *claims: dict) -> None:
    spark = lake.spark
    run_lakehouse(
        lake,
        run_id,
        create_feed_df(spark, *claims),
        create_enrollment_df(spark, *ENROLLMENT_RECORDS),
        create_sample_lookups(spark),
        SALT,
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("lake")
    run_pipeline(Lake(spark, str(folder)), "first", FIRST_CLAIM)
    return folder


@pytest.fixture
def lake(spark, built, tmp_path) -> Lake:
    return Lake(spark, str(shutil.copytree(built, tmp_path / "lake")))


def test_raw_ids_and_salt_are_not_stored_outside_bronze(built):
    non_bronze_files = list_data_files(built) - list_data_files(built / "bronze")
    contents = [str(pq.read_table(path).to_pylist()) for path in non_bronze_files]
    contents += [
        path.read_text()
        for path in built.rglob("*.json")
        if built / "bronze" not in path.parents
    ]
    assert any(hash_patient_id(SICK) in text for text in contents)
    assert not any("RAW-ID" in text or SALT in text for text in contents)


def test_restart_resumes_at_first_incomplete_stage(lake, tmp_path, monkeypatch):
    def simulate_crash(*_args):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lakehouse, "_update_gold", simulate_crash)
        run_pipeline(lake, "second", FIRST_CLAIM, SECOND_CLAIM)
    completed_stage_files = list_data_files(lake.bronze_claims) | list_data_files(
        lake.silver.path
    )
    run_pipeline(lake, "second", FIRST_CLAIM, SECOND_CLAIM)
    assert (
        list_data_files(lake.bronze_claims) | list_data_files(lake.silver.path)
        == completed_stage_files
    )
    assert collect_sorted_rows(
        lake.gold["patient_risk_scores"].read(), "disease_weight"
    ) == [(0,), (0,), (Decimal(1),)]
    assert collect_sorted_rows(lake.gold["readmission_labels"].read()) == [
        (hash_patient_id(SICK), 2024, 2, 1, 1)
    ]

    all_files = list_data_files(tmp_path)
    run_pipeline(lake, "second", FIRST_CLAIM, SECOND_CLAIM)
    assert list_data_files(tmp_path) == all_files


def test_restart_preserves_claims_after_interrupted_swap_of_only_silver_partition(
    lake, monkeypatch
):
    def crash_on_silver_move(spark, source, target):
        if source.startswith(lake.silver.path):
            raise SimulatedCrash
        move_folder(spark, source, target)

    monkeypatch.setattr(lakehouse, "_update_gold", lambda *_args: None)
    merge_records(create_feed_df(lake.spark, SECOND_CLAIM), lake.silver, SALT)
    compact(lake.silver)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_folder", crash_on_silver_move)
        run_pipeline(lake, "corrected", FIRST_CLAIM | {"feed_seq": 3})
    assert not list_data_files(lake.silver.path)
    run_pipeline(lake, "corrected", FIRST_CLAIM | {"feed_seq": 3})
    assert collect_sorted_rows(lake.silver.read(), "claim_id", "feed_seq") == [
        ("A", 3),
        ("B", 2),
    ]


def test_run_without_new_rows_does_not_rewrite_silver_or_gold(lake):
    files_before = list_data_files(lake.silver.path) | list_data_files(lake.gold.folder)
    run_pipeline(lake, "nothing_new")
    assert (
        list_data_files(lake.silver.path) | list_data_files(lake.gold.folder)
        == files_before
    )


def test_incremental_run_rescores_only_affected_patients_and_matches_full_build(
    spark, lake, tmp_path
):
    unaffected_files = list_data_files(
        f"{lake.gold['patient_risk_scores'].path}/payment_year=2025"
    )
    unaffected_files |= list_data_files(lake.gold["patient_demographics"].path)
    run_pipeline(
        lake,
        "second",
        SECOND_CLAIM,
        make_claim(3, SICK, "A", "20231231", "20240101", ["D3"]),
    )
    assert unaffected_files < list_data_files(lake.gold.folder)

    rebuilt_gold = Gold(spark, str(tmp_path / "rebuilt"))
    build_gold(
        lake.silver,
        create_enrollment_df(spark, *ENROLLMENT_RECORDS),
        create_sample_lookups(spark),
        rebuilt_gold,
        SALT,
    )
    write_labels(rebuilt_gold)
    for name in (*SCORING_TABLES, "readmission_labels"):
        assert collect_sorted_rows(lake.gold[name].read()) == collect_sorted_rows(
            rebuilt_gold[name].read()
        )


@pytest.mark.parametrize("changed", ["enrollment", "silver", "gold"])
def test_external_change_since_last_run_triggers_gold_rebuild(
    spark, lake, monkeypatch, changed
):
    enrollment_df = create_enrollment_df(
        spark, *ENROLLMENT_RECORDS[1 if changed == "enrollment" else 0 :]
    )
    if changed == "silver":
        merge_records(create_feed_df(spark, SECOND_CLAIM), lake.silver, SALT)
    if changed == "gold":
        lake.gold["patient_risk_scores"].append(lake.gold["patient_risk_scores"].read())
    monkeypatch.setattr(lakehouse, "build_gold", Mock(side_effect=SimulatedCrash))
    with pytest.raises(SimulatedCrash):
        run_lakehouse(
            lake,
            "next",
            create_feed_df(spark),
            enrollment_df,
            create_sample_lookups(spark),
            SALT,
        )


def test_rejects_run_id_with_path_traversal(lake):
    with pytest.raises(ValueError):
        run_pipeline(lake, "../elsewhere")


def test_run_rejects_wrong_salt_before_writing(spark, lake, tmp_path):
    files_before = list_data_files(tmp_path)
    with pytest.raises(quality.DataQualityError, match="salt"):
        run_lakehouse(
            lake,
            "second",
            create_feed_df(spark, SECOND_CLAIM),
            create_enrollment_df(spark),
            create_sample_lookups(spark),
            NEW_SALT,
        )
    assert list_data_files(tmp_path) == files_before


def test_lake_query_reads_materialized_mart(spark, built):
    trend_df = dashboards.score_trend(spark, str(built))
    assert collect_sorted_rows(trend_df) == [(2024, 2, 0.4), (2025, 1, 0.3)]
    assert all("/gold/patient_risk_scores/" in path for path in trend_df.inputFiles())


def test_gold_build_rejects_null_patient_id_before_writing(spark, lake, tmp_path):
    gold = Gold(spark, str(tmp_path / "other_gold"))
    with pytest.raises(
        quality.DataQualityError, match="beneficiary_summary.*stage_beneficiaries"
    ):
        build_gold(
            lake.silver,
            create_enrollment_df(spark, person(None)),
            create_sample_lookups(spark),
            gold,
            SALT,
        )
    assert not Path(gold.folder).exists()


def test_lake_query_requires_matching_salt_for_masking(spark, built):
    with pytest.raises(quality.DataQualityError, match="salt"):
        audits.duplicate_claims_audit(spark, str(built))
    with setting(spark, SALT_SETTING, SALT):
        assert audits.duplicate_claims_audit(spark, str(built)).isEmpty()


def test_quality_checks_detect_wrong_salt_when_silver_fingerprint_is_missing(
    spark, lake, tmp_path
):
    enrollment_df = create_enrollment_df(spark, *ENROLLMENT_RECORDS)
    gold = Gold(spark, str(tmp_path / "other_gold"))
    silver_copy_path = shutil.copytree(
        lake.silver.path, tmp_path / "copied", ignore=shutil.ignore_patterns("_salt")
    )
    assert quality.profile_mart(lake.gold["patient_risk_scores"].read()).first().passed
    build_gold(
        silver_table(spark, str(silver_copy_path)),
        enrollment_df,
        create_sample_lookups(spark),
        gold,
        NEW_SALT,
    )
    assert not quality.profile_mart(gold["patient_risk_scores"].read()).first().passed
    overlap_df = quality.join_overlap(
        lake.silver.read(), staged_beneficiaries(enrollment_df, NEW_SALT)
    )
    assert collect_sorted_rows(overlap_df, "key_level", "match_rate") == [
        ("patient", 0),
        ("patient_year", 0),
    ]


@pytest.mark.parametrize("step", [4, 9, 12])
def test_interrupted_salt_rotation_completes_on_retry(spark, lake, step):
    tables = [lake.silver, lake.gold["stage_beneficiaries"]]
    old_to_new_hash = {
        hash_patient_id(patient): hash_patient_id(patient, NEW_SALT)
        for patient in (SICK, WELL)
    }
    expected = [
        sorted(
            (old_to_new_hash[row[0]], *row[1:])
            for row in collect_sorted_rows(table.read())
        )
        for table in tables
    ]
    rotate = partial(
        rotate_salt,
        tables,
        [
            create_feed_df(spark, FIRST_CLAIM),
            create_enrollment_df(spark, *ENROLLMENT_RECORDS),
        ],
        SALT,
        NEW_SALT,
    )
    assert run_with_crash_at_write(step, rotate)
    with pytest.raises(quality.DataQualityError, match="rotation"):
        merge_records(create_feed_df(spark, SECOND_CLAIM), lake.silver, SALT)
    rotate()
    assert [collect_sorted_rows(table.read()) for table in tables] == expected


def test_rotation_with_wrong_old_salt_leaves_data_unchanged(spark, lake, tmp_path):
    files_before = list_data_files(tmp_path)
    with pytest.raises(quality.DataQualityError, match="1 stored patients"):
        rotate_salt(
            [lake.silver],
            [create_feed_df(spark, FIRST_CLAIM)],
            "not the salt",
            NEW_SALT,
        )
    assert list_data_files(tmp_path) == files_before
