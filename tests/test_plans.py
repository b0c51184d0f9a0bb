"""Tests for the physical plan properties that determine performance at scale."""

import re
from unittest.mock import Mock

import pytest

from claimloom.operators import cleaning, joins
from claimloom.operators.changes import is_changed_after
from claimloom.operators.cleaning import silver_claims
from claimloom.operators.joins import filter_by_patients
from claimloom.plans import (
    audits,
    bronze,
    dashboards,
    diagnoses,
    feed,
    gold,
    readmissions,
    silver,
)
from claimloom.plans.expected import SQL_DIR, load_expected_sql
from claimloom.plans.index import named_queries
from claimloom.plans.tables import open_tables
from claimloom.sources import pages
from claimloom.sources.feed import read_feed
from tests.compare import assert_query_matches_sql, submit_checks_concurrently
from tests.samples import SALT, make_claim, create_feed_df, setting, without_broadcasts


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(query) -> str:
        with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
            query(spark, data_dirs["realistic"]).explain()
        return capsys.readouterr().out

    return explain


def test_scoring_scans_claims_once_and_prunes_unused_columns(plan_of):
    (scan,) = re.findall(
        r"FileScan.*inpatient_claims.*", plan_of(dashboards.score_trend)
    )
    assert "icd9_dgns_cd_10" in scan and "IsNotNull(clm_id)" in scan
    assert not re.search("clm_rmrk_txt|icd9_prcdr|clm_pmt_amt", scan)


def test_scoring_shuffles_three_times_on_patient_hash_and_never_on_raw_id(plan_of):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*", plan_of(dashboards.score_trend)
    )
    assert sum("patient_id_hash" in shuffle for shuffle in shuffles) == 3
    assert not any("desynpuf_id" in shuffle for shuffle in shuffles)


def test_claims_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*, 1, Partial", plan_of(silver.claims_by_year))


def test_claim_id_filter_is_pushed_down_to_raw_scan(plan_of):
    plan = plan_of(
        lambda spark, data_dir: open_tables(spark, data_dir).silver.filter(
            "claim_id = '7'"
        )
    )
    assert "EqualTo(clm_id,7)" in plan


def test_each_id_is_masked_once(plan_of):
    assert plan_of(dashboards.score_trend).count("sha2(") == 2


@pytest.mark.parametrize(
    "query",
    [
        readmissions.readmission_training_set,
        dashboards.payment_by_risk_decile,
        dashboards.top_risk_patients,
    ],
)
def test_reused_claims_are_cleaned_once(plan_of, query, monkeypatch):
    monkeypatch.setattr(
        cleaning,
        "winning_versions",
        deduplicate_spy := Mock(wraps=cleaning.winning_versions),
    )
    assert "inpatient_claims" not in plan_of(query)
    assert deduplicate_spy.call_count == 1


@pytest.mark.parametrize(
    "query", [readmissions.class_balance, readmissions.readmission_training_set]
)
def test_patient_label_join_uses_sort_merge_regardless_of_size_estimate(plan_of, query):
    assert re.findall(r"(\w+Join) \[patient_id_hash.*Inner", plan_of(query)) == [
        "SortMergeJoin"
    ]


def test_stratified_split_does_not_broadcast_patients(plan_of, monkeypatch):
    monkeypatch.setattr("claimloom.ml.splits.checkpointed", lambda df: df)
    assert set(
        re.findall(
            r"(\w+Join) \[patient_id_hash", plan_of(readmissions.stratified_split)
        )
    ) == {"SortMergeJoin"}


def test_pages_are_parsed_once(plan_of, monkeypatch):
    monkeypatch.setattr(pages, "_parse", parse_spy := Mock(wraps=pages._parse))
    assert "from_json" not in plan_of(bronze.bronze_pages_read)
    assert parse_spy.call_count == 1


def test_small_patient_lookup_uses_predicate_pushdown_instead_of_join(spark, plan_of):
    def query_single_patient(spark, data_dir):
        claims = silver.claims_bronze_to_silver(spark, data_dir)
        return filter_by_patients(claims.select("patient_id_hash").limit(1), claims)

    plan = plan_of(query_single_patient)
    assert "EqualTo(patient_id_hash" in plan and "Join" not in plan


def test_single_year_report_uses_partition_pruning(plan_of):
    assert re.search(
        r"PartitionFilters: \[.*claim_year#\d+ = 2024", plan_of(silver.silver_year_read)
    )


def test_page_query_pushes_down_sequence_range_filter(plan_of):
    scans = re.findall(r"PushedFilters.*", plan_of(feed.feed_page_slice))
    assert scans and all(
        "GreaterThan(updated_at" in scan and "LessThanOrEqual(feed_seq" in scan
        for scan in scans
    )


def test_watermark_filter_is_pushed_down_to_feed_with_inferred_schema(plan_of):
    def read_incremental_feed(spark, data_dir):
        return read_feed(spark, f"{data_dir}/inpatient_claims.parquet").filter(
            is_changed_after("2026-01-01T00:00:00")
        )

    assert "GreaterThan(updated_at" in plan_of(read_incremental_feed)


def test_query_plans_do_not_expose_salt(spark, capsys):
    silver_claims(create_feed_df(spark, make_claim(1)), SALT).explain(extended=True)
    assert SALT not in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        gold.institutional_score_comparison,
        audits.score_contributions,
        audits.condition_recapture_gaps,
        diagnoses.unmapped_codes,
        feed.load_run_windows,
        feed.clock_mark_missed_rows,
        readmissions.risk_score_roc_auc,
    ],
)
def test_queries_use_equi_joins_and_respect_broadcast_threshold(spark, plan_of, query):
    with without_broadcasts(spark):
        assert not re.search("Broadcast|CartesianProduct|EvalPython", plan_of(query))


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dirs):
    def compare(dataset_name: str, query_name: str) -> None:
        assert_query_matches_sql(
            spark,
            data_dirs,
            named_queries(),
            load_expected_sql(SQL_DIR),
            dataset_name,
            query_name,
        )

    with without_broadcasts(spark), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "FEW_PATIENTS", 0)
        yield from submit_checks_concurrently(request, compare)
