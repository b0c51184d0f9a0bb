"""Tests for Silver builds, incremental merges and downstream score refreshes."""

import shutil
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimloom.jobs.compaction import compact, compact_and_report
from claimloom.jobs.refresh import refresh_scores
from claimloom.jobs.silver import RunSummary, build_silver, merge_records
from claimloom.operators.cleaning import silver_claims
from claimloom.operators.conditions import conditions
from claimloom.operators.demographics import demographics
from claimloom.operators.scoring import risk_scores
from claimloom.operators.staging import staged_beneficiaries
from claimloom.sources import swaps
from claimloom.sources.lake import Gold, silver_table
from claimloom.sources.year_table import YearTable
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
from tests.stops import run_with_crash_at_write

HISTORICAL_CLAIMS = [
    make_claim(1, "P2", "untouched", start="20220101", codes=["D4"]),
    make_claim(2, "P1", "moves back a year", start="20240101", codes=["D1"]),
    make_claim(3, "P1", "gains a date", start=None),
    make_claim(4, "P1", "corrected", codes=["D2"]),
    make_claim(5, "P1", "keeps its place", start="20220601"),
]
INCREMENTAL_CLAIMS = [
    make_claim(6, "P1", "moves back a year", start="20231231", codes=["D1"]),
    make_claim(7, "P1", "gains a date", start="20240505"),
    make_claim(8, "P1", "corrected", codes=["D3"]),
    make_claim(9, "P1", "keeps its place", start="20250101"),
    make_claim(10, "P1", "new", start="20260101"),
    make_claim(11, "", "no patient"),
]
EXPECTED_MERGED_ROWS = [
    (1, 2022),
    (5, 2022),
    (6, 2023),
    (7, 2024),
    (8, 2024),
    (10, 2026),
]


def copy_table(table: YearTable, suffix: object) -> YearTable:
    return replace(table, path=shutil.copytree(table.path, f"{table.path}_{suffix}"))


@pytest.fixture
def silver(spark, tmp_path) -> YearTable:
    table = silver_table(spark, str(tmp_path / "silver"))
    build_silver(create_feed_df(spark, *HISTORICAL_CLAIMS), table, SALT)
    return table


def test_run_summary_accounts_for_every_record(spark, tmp_path):
    records = create_feed_df(
        spark,
        *HISTORICAL_CLAIMS,
        *INCREMENTAL_CLAIMS,
        *INCREMENTAL_CLAIMS[-2:],
        make_claim(12, start="19000101"),
        make_claim(13, "P3", start=""),
    )
    assert build_silver(
        records, silver_table(spark, str(tmp_path)), SALT
    ) == RunSummary(
        records_read=15,
        dropped_bad_keys=2,
        undated_records=2,
        dropped_duplicates=5,
        records_written=8,
        sentinel_written=2,
    )


def test_merge_matches_full_build_without_rewriting_unaffected_files(spark, silver):
    unaffected_files = list_data_files(f"{silver.path}/claim_year=2022")
    merge_records(create_feed_df(spark, *INCREMENTAL_CLAIMS), silver, SALT)
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        silver_claims(
            create_feed_df(spark, *HISTORICAL_CLAIMS, *INCREMENTAL_CLAIMS), SALT
        )
    )
    assert list_data_files(f"{silver.path}/claim_year=2022") == unaffected_files

    files_after_merge = list_data_files(silver.path)
    merge_records(create_feed_df(spark, *INCREMENTAL_CLAIMS), silver, SALT)
    assert list_data_files(silver.path) == files_after_merge


def test_merge_preserves_source_only_and_target_only_columns(spark, silver):
    merge_records(
        create_feed_df(spark, make_claim(20, "P3")).selectExpr("*", "'east' AS ward"),
        silver,
        SALT,
    )
    merge_records(create_feed_df(spark, *INCREMENTAL_CLAIMS), silver, SALT)
    assert collect_sorted_rows(
        silver.read_all_columns().dropna(subset="ward"), "feed_seq", "ward"
    ) == [(20, "east")]


def test_merge_retry_recovers_from_crash_at_any_step(spark, silver):
    for crash_step in count(1):
        table = copy_table(silver, crash_step)
        merge = partial(
            merge_records, create_feed_df(spark, *INCREMENTAL_CLAIMS), table, SALT
        )
        if not run_with_crash_at_write(crash_step, merge):
            break
        merge()
        assert (
            collect_sorted_rows(table.read(), "feed_seq", "claim_year")
            == EXPECTED_MERGED_ROWS
        )
    assert crash_step > 4


def test_correction_rewrites_single_file_in_partition_once(spark, silver, monkeypatch):
    for feed_seq in (20, 21):
        merge_records(
            create_feed_df(spark, make_claim(feed_seq, f"P{feed_seq}")), silver, SALT
        )
    files_before = list_data_files(silver.path)
    staged_inodes = set()
    original_publish = swaps._publish

    def record_inodes_and_publish(spark, table, staging_dir):
        staged_inodes.update(
            path.stat().st_ino for path in Path(staging_dir).rglob("part-*")
        )
        original_publish(spark, table, staging_dir)

    monkeypatch.setattr(swaps, "_publish", record_inodes_and_publish)
    assert merge_records(
        create_feed_df(spark, make_claim(22, "P20"), make_claim(23, "")), silver, SALT
    )[:2] == (2, 1)
    (removed_file,), (added_file,) = (
        files_before - list_data_files(silver.path),
        list_data_files(silver.path) - files_before,
    )
    assert pq.read_table(added_file)["feed_seq"].to_pylist() == [
        22
    ] and staged_inodes == {added_file.stat().st_ino}
    assert Path(
        swaps.replaced_files_dir(silver.path),
        removed_file.parent.name,
        f"{removed_file.name}.retired",
    ).exists()


def test_build_with_many_tasks_limits_file_count_and_counts_each_record_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimloom.jobs.silver.MAX_TASKS_WRITING_ALL_YEARS", 0)
    records = create_feed_df(
        spark,
        *(
            make_claim(n, f"P{n}", start="20240101" if n > 9 else None)
            for n in range(400)
        ),
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            build_silver(records, silver_table(spark, str(tmp_path)), SALT).records_read
            == 400
        )
    assert [
        len(list_data_files(tmp_path / f"claim_year={year}")) for year in (1900, 2024)
    ] == [1, 8]


def test_compaction_preserves_rows_and_columns_after_crash_and_is_idempotent(
    spark, silver
):
    merge_records(
        create_feed_df(spark, make_claim(20, "P3")).selectExpr(
            "*", "'east' AS `the.ward`"
        ),
        silver,
        SALT,
    )
    expected = Counter(
        frozenset(row.asDict().items()) for row in silver.read_all_columns().collect()
    )
    unaffected_files = {
        path for path in silver.file_sizes() if "2024" not in path.split("/")[0]
    }
    for crash_step in count(1):
        table = copy_table(silver, crash_step)
        crashed = run_with_crash_at_write(crash_step, partial(compact, table))
        compact(table)
        assert (
            Counter(
                frozenset(row.asDict().items())
                for row in table.read_all_columns().collect()
            )
            == expected
        )
        assert len(set(table.file_sizes()) ^ unaffected_files) == 1
        if not crashed:
            break
    assert crash_step > 4 and not run_with_crash_at_write(1, partial(compact, table))


def test_compaction_report_counts_files_and_claims_per_year(spark, silver):
    merge_records(
        create_feed_df(spark, make_claim(20, "P3", clm_pmt_amt="-5")), silver, SALT
    )
    assert collect_sorted_rows(
        compact_and_report(silver, target_bytes=100), "files_after"
    ) == [(1,), (1,), (2,)]
    assert collect_sorted_rows(compact_and_report(silver)) == [
        (1900, 1, 1, 1, 1, 100),
        (2022, 1, 1, 2, 2, 200),
        (2024, 2, 1, 3, 2, 195),
    ]


def test_refresh_rescores_original_year_of_moved_claim_after_crash(
    spark, silver, tmp_path
):
    enrollment = create_enrollment_df(
        spark,
        person("P1", 2023),
        person("P1", 2024),
        person("P2", 2022),
        person("P2", 2024),
    )
    demographics_df = demographics(staged_beneficiaries(enrollment, SALT))
    lookups = create_sample_lookups(spark)
    mart = Gold(spark, str(tmp_path))["patient_risk_scores"]
    mart.replace_all(
        risk_scores(
            demographics_df,
            conditions(silver.read(), lookups.crosswalk, lookups.hierarchy),
            lookups.weights,
        )
    )
    unaffected_files = list_data_files(f"{mart.path}/payment_year=2022")

    # Simulate a crash after the Silver merge but before the mart is updated.
    merge_records(create_feed_df(spark, *INCREMENTAL_CLAIMS), silver, SALT)
    refresh_scores(
        create_feed_df(spark, *INCREMENTAL_CLAIMS),
        silver,
        mart,
        demographics_df,
        lookups,
        SALT,
    )

    expected = [
        ("P1", 2023, "1"),
        ("P1", 2024, "0.03"),
        ("P2", 2022, "0.004"),
        ("P2", 2024, "0"),
    ]
    actual = collect_sorted_rows(
        mart.read(), "patient_id_hash", "payment_year", "disease_weight"
    )
    assert actual == sorted(
        (hash_patient_id(patient_id), year, Decimal(weight))
        for patient_id, year, weight in expected
    )
    assert list_data_files(f"{mart.path}/payment_year=2022") == unaffected_files
