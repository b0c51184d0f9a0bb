"""Tests that force the large-input code paths on small datasets. All IDs and codes are synthetic."""

import gzip
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from claimloom import session
from claimloom.functions.masking import pack_ids, unpack_ids
from claimloom.jobs import refresh, rotation
from claimloom.jobs.delta_load import load_missed_records
from claimloom.jobs.refresh import rescore_patients
from claimloom.jobs.silver import build_silver, merge_records
from claimloom.ml.splits import split_by_label
from claimloom.operators import cleaning, joins
from claimloom.operators.conditions import conditions
from claimloom.operators.demographics import demographics
from claimloom.operators.ordering import assign_range_blocks
from claimloom.operators.quality import relation_counts
from claimloom.operators.readmissions import LABEL, training_set
from claimloom.operators.scoring import risk_scores, score_changes
from claimloom.operators.staging import staged_beneficiaries
from claimloom.plans import model as model_queries
from claimloom.plans.tables import DEMO_SALT, open_tables
from claimloom.schemas import PATIENT
from claimloom.session import stored
from claimloom.sources.feed import read_feed, stream_feed
from claimloom.sources.lake import Gold, silver_table
from claimloom.sources.landing import land_delivery
from claimloom.sources.year_table import YearTable
from claimloom.streaming import upserts
from claimloom.streaming.progress import StreamConfig
from tests import samples
from tests.samples import (
    SALT,
    make_claim,
    list_data_files,
    create_feed_df,
    create_df,
    hash_patient_id,
    collect_sorted_rows,
    setting,
)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Treat every input and patient set as large, and limit the broadcast prefilter to a single row."""
    with (
        setting(spark, joins.SMALL_INPUT_SETTING, "-1"),
        setting(spark, joins.BROADCAST_LIMIT_SETTING, "380"),
        pytest.MonkeyPatch.context() as patch,
    ):
        patch.setattr(joins, "FEW_PATIENTS", 0)
        yield


def create_corrected_claims_df(spark: SparkSession) -> DataFrame:
    """Create 200 claims, 20 updates (10 to an earlier year, 10 undated) and 3 records missing a key or date."""
    originals = [make_claim(n, f"P{n}") for n in range(200)]
    updates = [
        make_claim(200 + n, f"P{n}", start="20230101" if n < 10 else None)
        for n in range(20)
    ]
    return create_feed_df(
        spark,
        *originals,
        *updates,
        make_claim(300, None),
        make_claim(301, ""),
        make_claim(302, "undated", start=None),
    )


def test_large_delivery_is_compressed_and_round_trips(spark, tmp_path):
    feed_df = create_corrected_claims_df(spark)
    with as_if_large(spark):
        land_delivery(feed_df, str(tmp_path), "night")
    assert {path.suffix for path in list_data_files(tmp_path)} == {".gz"}
    assert collect_sorted_rows(
        read_feed(spark, str(tmp_path), "json")
    ) == collect_sorted_rows(feed_df)


@pytest.mark.parametrize("limit", ["-1", "380", "20000"])
def test_semi_and_anti_joins_match_native_joins_for_any_prefilter_size(spark, limit):
    df = spark.range(5000).selectExpr("nullif(id % 4000, 7) AS key", "id")
    keys_df = stored(spark.range(1000).selectExpr("int(id * 3) AS key"))
    with setting(spark, joins.BROADCAST_LIMIT_SETTING, limit):
        assert collect_sorted_rows(
            joins.semi_join(df, keys_df, ["key"])
        ) == collect_sorted_rows(df.join(keys_df, "key", "left_semi"))
        assert collect_sorted_rows(
            joins.anti_join(df, keys_df, ["key"])
        ) == collect_sorted_rows(df.join(keys_df, "key", "left_anti"))


def test_large_build_shuffles_only_duplicate_claims_and_writes_same_rows(
    spark, tmp_path, monkeypatch
):
    feed_df = create_corrected_claims_df(spark)
    silver = silver_table(spark, str(tmp_path))
    shuffled_counts = []

    def count_rows(duplicates_df: DataFrame, *_args) -> object:
        shuffled_counts.append(duplicates_df.count())
        return DEFAULT

    monkeypatch.setattr(
        cleaning,
        "tally_versions",
        Mock(wraps=cleaning.tally_versions, side_effect=count_rows),
    )
    with as_if_large(spark):
        assert build_silver(feed_df, silver, SALT) == (223, 2, 11, 20, 201, 1)
    assert shuffled_counts == [42]
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        cleaning.silver_claims(feed_df, SALT), *silver.read().columns
    )
    assert all(
        path.name.endswith(".zstd.parquet") for path in list_data_files(tmp_path)
    )


def test_large_merge_skips_repartitioning_retained_rows_and_matches_full_build(
    spark, tmp_path, monkeypatch
):
    feed_df = create_corrected_claims_df(spark)
    silver = silver_table(spark, str(tmp_path))
    build_silver(feed_df.filter("feed_seq < 150"), silver, SALT)
    monkeypatch.setattr(YearTable, "in_ranges", Mock(side_effect=AssertionError))
    with as_if_large(spark):
        merge_records(feed_df.filter("feed_seq >= 100"), silver, SALT)
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        cleaning.silver_claims(feed_df, SALT), *silver.read().columns
    )


def test_rescoring_many_patients_ignores_prefilter_false_positives(spark, tmp_path):
    patient_ids = [f"P{n}" for n in range(3000)]
    lookups = samples.create_sample_lookups(spark)
    demographics_df = stored(
        demographics(
            staged_beneficiaries(
                samples.create_enrollment_df(spark, *map(samples.person, patient_ids)),
                SALT,
            )
        )
    )
    feed_df = create_feed_df(
        spark,
        *(
            make_claim(n, patient_id, codes=["D1"])
            for n, patient_id in enumerate(patient_ids)
        ),
    )
    claims_df = stored(cleaning.silver_claims(feed_df, SALT))
    mart = Gold(spark, str(tmp_path))["patient_risk_scores"]
    mart.replace_all(
        risk_scores(
            demographics_df,
            conditions(claims_df.limit(0), lookups.crosswalk, lookups.hierarchy),
            lookups.weights,
        )
    )
    patients_df = create_df(
        spark,
        [(hash_patient_id(patient_id),) for patient_id in patient_ids[:2000]],
        f"{PATIENT} string",
    )
    with setting(spark, joins.BROADCAST_LIMIT_SETTING, "1000"):
        assert (
            2000
            < joins.prefilter_by_patients(patients_df, demographics_df).count()
            < 3000
        )
        rescore_patients(patients_df, claims_df, mart, demographics_df, lookups)
    assert collect_sorted_rows(
        mart.read().filter("disease_weight = 1"), PATIENT
    ) == collect_sorted_rows(patients_df)
    assert mart.read().count() == 3000


def test_stream_with_large_history_ranks_only_duplicate_claims(
    spark, tmp_path, monkeypatch
):
    input_path = str(tmp_path / "inbox")
    alerts = upserts.alerts_table(spark, str(tmp_path / "alerts"))
    monkeypatch.setattr(
        upserts, "winning_versions", dedup_spy := Mock(wraps=cleaning.winning_versions)
    )

    def ingest_and_read_alerts(*claims: dict) -> list[tuple]:
        create_feed_df(spark, *claims).write.parquet(input_path, "append")
        stream_df = stream_feed(spark, input_path, "parquet", ())
        stream_config = StreamConfig(str(tmp_path / "progress"))
        with as_if_large(spark):
            upserts.track_readmissions(
                stream_df, str(tmp_path / "stays"), alerts, SALT, stream_config
            ).awaitTermination()
        return collect_sorted_rows(alerts.read(), "claim_id", "gap_days")

    assert ingest_and_read_alerts(
        make_claim(1, "P1", "A"), make_claim(2, "P1", "B", "20240120", "20240121")
    ) == [("B", 8)]
    assert ingest_and_read_alerts(make_claim(3, "P1", "A", end="20240115")) == [
        ("B", 5)
    ]
    assert (
        dedup_spy.call_count == 2
        and "_sieve_row"
        in dedup_spy.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    )


def test_salt_rotation_joins_on_binary_keys_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    feed_df = create_corrected_claims_df(spark)
    silver = silver_table(spark, str(tmp_path))
    build_silver(feed_df, silver, SALT)
    monkeypatch.setattr(
        rotation, "join_lookup", join_spy := Mock(wraps=joins.join_lookup)
    )
    with as_if_large(spark):
        for _ in range(2):
            rotation.rotate_salt([silver], [feed_df], SALT, "another")
    assert {dtype for _, dtype in join_spy.call_args.args[1].dtypes} == {"binary"}
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        cleaning.silver_claims(feed_df, "another"), *silver.read().columns
    )


def test_large_backfill_writes_each_missed_record_once_in_compressed_pages(
    spark, tmp_path
):
    feed_df = create_corrected_claims_df(spark).replace("2024-02-01T00:00:00", "")
    bronze_path = str(tmp_path / "bronze")
    with as_if_large(spark):
        land_delivery(feed_df.filter("feed_seq < 200"), bronze_path, "earlier")
        load_result = load_missed_records(
            feed_df.union(feed_df), bronze_path, str(tmp_path / "marks"), page_size=10
        )
    pages = [
        gzip.decompress(page.read_bytes())
        for page in list_data_files(load_result.folder)
    ]
    assert sorted(len(page.splitlines()) for page in pages) == [3, 10, 10]
    assert collect_sorted_rows(
        read_feed(spark, load_result.folder, "json")
    ) == collect_sorted_rows(feed_df.filter("feed_seq >= 200"))


def test_distinct_patient_counts_use_binary_md5_keys(spark, capsys):
    df = stored(
        create_df(
            spark,
            [("a", 1), ("a", 1), ("A", 1), ("a", 2), (None, 2)],
            f"{PATIENT} string, year int",
        )
    )
    counts_df = relation_counts({"table": (df, "year")})
    counts_df.explain()
    assert "unhex(md5(" in capsys.readouterr().out
    assert collect_sorted_rows(counts_df) == [
        ("table", "1", 3, 2),
        ("table", "2", 2, 1),
        ("table", "all", 5, 2),
    ]


def test_large_merge_avoids_shuffling_most_new_claims(spark, tmp_path, monkeypatch):
    feed_df = create_corrected_claims_df(spark)
    silver = silver_table(spark, str(tmp_path))
    build_silver(feed_df.filter("feed_seq < 150"), silver, SALT)
    row_counts, original_hint = [], type(feed_df).hint

    def count_update_candidates(df: DataFrame, name: str) -> DataFrame:
        if "challenger" in df.columns:
            row_counts.append(df.count())
        return original_hint(df, name)

    monkeypatch.setattr(type(feed_df), "hint", count_update_candidates)
    with as_if_large(spark):
        assert (
            merge_records(
                feed_df.filter("feed_seq >= 100"), silver, SALT
            ).records_written
            == 121
        )
    (shuffled_count,) = row_counts
    assert 70 <= shuffled_count < 80
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        cleaning.silver_claims(feed_df, SALT), *silver.read().columns
    )


def test_cleaning_large_feed_ranks_only_duplicate_claims(spark, monkeypatch):
    feed_df = create_corrected_claims_df(spark)
    expected = collect_sorted_rows(cleaning.silver_claims(feed_df, SALT))
    monkeypatch.setattr(
        cleaning, "winning_versions", dedup_spy := Mock(wraps=cleaning.winning_versions)
    )
    with as_if_large(spark):
        assert (
            collect_sorted_rows(cleaning.silver_claims(feed_df, SALT, stored))
            == expected
        )
    assert dedup_spy.call_args.args[0].count() == 40


def test_pack_ids_halves_masked_id_size_and_round_trips_any_string(spark):
    ids = [
        hash_patient_id("P1"),
        hash_patient_id("P1").upper(),
        hash_patient_id("P1") + "\n",
        "ab",
        "é" * 16,
        "",
        None,
    ]
    df = create_df(spark, [(patient,) for patient in ids], f"{PATIENT} string")
    assert pack_ids(df).first()[0] == bytes.fromhex(hash_patient_id("P1"))
    assert collect_sorted_rows(
        unpack_ids(pack_ids(df).distinct())
    ) == collect_sorted_rows(df)


def test_revise_alerts_shuffles_stays_with_packed_ids(spark, tmp_path, monkeypatch):
    feed_df = create_feed_df(
        spark,
        make_claim(1, "P1", "A"),
        make_claim(2, "P1", "B", "20240120", "20240121"),
        make_claim(3, "P2"),
    )
    claims_df = stored(cleaning.silver_claims(feed_df, SALT))
    alerts = upserts.alerts_table(spark, str(tmp_path))
    monkeypatch.setattr(
        refresh, "flag_readmissions", flag_spy := Mock(wraps=refresh.flag_readmissions)
    )
    refresh.revise_alerts(claims_df.select(PATIENT).distinct(), claims_df, alerts)
    assert dict(flag_spy.call_args.args[0].dtypes)[PATIENT] == "binary"
    assert collect_sorted_rows(alerts.read(), PATIENT, "claim_id", "gap_days") == [
        (hash_patient_id("P1"), "B", 8)
    ]


def test_skewed_packed_id_is_split_into_range_blocks(spark):
    df = pack_ids(
        spark.range(5000).selectExpr(f"'{hash_patient_id('P1')}' AS {PATIENT}", "id")
    )
    assert max(
        collect_sorted_rows(
            assign_range_blocks(df, ["id"], [PATIENT]).groupBy("block").count(), "count"
        )
    ) < (1000,)


def test_rescoring_and_score_comparison_join_on_packed_ids(
    spark, tmp_path, monkeypatch
):
    lookups = samples.create_sample_lookups(spark)
    mart = Gold(spark, str(tmp_path))["patient_risk_scores"]
    demographics_df = stored(
        demographics(
            staged_beneficiaries(
                samples.create_enrollment_df(spark, samples.person()), SALT
            )
        )
    )
    claims_df = stored(
        cleaning.silver_claims(create_feed_df(spark, make_claim(1, codes=["D1"])), SALT)
    )
    previous_scores_df = stored(
        risk_scores(
            demographics_df,
            conditions(claims_df.limit(0), lookups.crosswalk, lookups.hierarchy),
            lookups.weights,
        )
    )
    join_key_types = []
    original_join = type(demographics_df).join

    def record_join_key_type(
        df: DataFrame, other: DataFrame, on: list[str], *how: str
    ) -> DataFrame:
        if PATIENT in on:
            join_key_types.append(dict(df.dtypes)[PATIENT])
        return original_join(df, other, on, *how)

    monkeypatch.setattr(type(demographics_df), "join", record_join_key_type)
    rescore_patients(
        claims_df.select(PATIENT), claims_df, mart, demographics_df, lookups
    )
    assert collect_sorted_rows(
        score_changes(previous_scores_df, mart.read()), PATIENT, "score_change"
    ) == [(hash_patient_id("P1"), 1)]
    assert join_key_types == ["binary", "binary"]


@pytest.fixture(scope="module")
def raw_folder(spark, tmp_path_factory) -> str:
    """Write the corrected claims, matching enrollment and sample lookups as Parquet and return the directory."""
    folder = tmp_path_factory.mktemp("raw")
    lookups = samples.create_sample_lookups(spark)
    tables = {
        "inpatient_claims": create_corrected_claims_df(spark),
        "beneficiary_summary": samples.create_enrollment_df(
            spark, *(samples.person(f"P{n}") for n in range(200))
        ),
        "icd9_crosswalk": lookups.crosswalk,
        "hcc_hierarchy": lookups.hierarchy,
        "hcc_weights": lookups.weights,
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def ranked(monkeypatch) -> list[int]:
    """Record the input row count of each call to ``cleaning.winning_versions``."""
    row_counts = []
    deduplicate = cleaning.winning_versions

    def count_rows(versions_df: DataFrame) -> DataFrame:
        row_counts.append(versions_df.count())
        return deduplicate(versions_df)

    monkeypatch.setattr(cleaning, "winning_versions", count_rows)
    return row_counts


def test_training_set_from_large_feed_ranks_only_duplicate_claims(
    spark, raw_folder, ranked
):
    with setting(spark, joins.SMALL_INPUT_SETTING, "-1"):
        examples_df = open_tables(spark, raw_folder).training_set
    assert ranked == [40]
    expected = sorted(
        (hash_patient_id(f"P{n}", DEMO_SALT), 2024) for n in range(10, 200)
    )
    assert collect_sorted_rows(examples_df, PATIENT, "payment_year") == expected


def test_building_gold_model_inputs_cleans_claims_once(spark, raw_folder, ranked):
    with setting(spark, joins.SMALL_INPUT_SETTING, "-1"):
        gold = model_queries._build_gold_model_inputs(spark, raw_folder)
    assert ranked == [40]
    assert collect_sorted_rows(
        gold["readmission_labels"].read()
    ) == collect_sorted_rows(open_tables(spark, raw_folder).labels)


def test_large_feed_parses_each_path_once_and_preserves_arrival_order(
    spark, tmp_path, capsys
):
    file_names = [
        "pull_2/page=10/a.json",
        "pull_2/page=9/a b%.json",
        "pull_10/part_3.json",
        "loose.json",
    ]
    lines = '{"CLM_ID": "A", "updated_at": "2024-02-01T00:00:00"}\n{"CLM_ID": "B"}\n{"CLM_ID": "C", "feed_seq": 1}\n'
    folder = samples.write_files(tmp_path, dict.fromkeys(file_names, lines))
    with setting(spark, joins.SMALL_INPUT_SETTING, "-1"):
        feed_df = read_feed(spark, folder, "json")
    feed_df.explain("formatted")
    per_record_plan, _, per_file_plan = capsys.readouterr().out.partition(
        ") Scan binaryFile"
    )
    assert "regexp_extract" in per_file_plan
    assert (
        "regexp_extract"
        not in per_record_plan + per_file_plan.partition(") BroadcastExchange")[2]
    )
    assert collect_sorted_rows(feed_df) == collect_sorted_rows(
        read_feed(spark, folder, "json")
    )


def test_forecast_cleans_claims_once_for_scores_and_labels(spark, raw_folder, ranked):
    with setting(spark, joins.SMALL_INPUT_SETTING, "-1"):
        model_queries.readmission_next_year_model(spark, raw_folder)
    assert ranked == [40]


def test_large_table_build_and_merge_avoid_materializing_all_versions(
    spark, tmp_path, monkeypatch
):
    feed_df = stored(create_corrected_claims_df(spark))
    silver = silver_table(spark, str(tmp_path))
    monkeypatch.setattr(session, "stored", stored_spy := Mock(wraps=stored))
    with as_if_large(spark):
        assert build_silver(
            feed_df.filter("feed_seq < 205"), silver, SALT, is_table=True
        ) == (205, 0, 0, 5, 200, 0)
        assert merge_records(
            feed_df.filter("feed_seq >= 205"), silver, SALT, is_table=True
        ) == (18, 2, 11, 0, 16, 11)
    materialized_columns = [
        call.args[0].columns
        for call in stored_spy.call_args_list
        if "prvdr_num" in call.args[0].columns
    ]
    assert len(materialized_columns) == 1 and "claim_year" in materialized_columns[0]
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        cleaning.silver_claims(feed_df, SALT), *silver.read().columns
    )


def test_training_set_masks_once_and_joins_on_packed_ids(
    spark, raw_folder, monkeypatch, capsys
):
    tables = open_tables(spark, raw_folder)
    expected_df = training_set(tables.scored, tables.labels)
    monkeypatch.setattr(
        "claimloom.operators.readmissions.training_set",
        training_set_spy := Mock(wraps=training_set),
    )
    examples_df = tables.training_set
    assert [dict(df.dtypes)[PATIENT] for df in training_set_spy.call_args.args] == [
        "binary",
        "binary",
    ]
    examples_df.explain()
    assert capsys.readouterr().out.count("sha2(") == 1
    assert (examples_df.dtypes, collect_sorted_rows(examples_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize("percent", [0, 20, 100])
def test_stratified_split_ranks_few_rows_and_holds_out_lowest_hashes(
    spark, monkeypatch, percent
):
    examples_df = spark.range(6000).selectExpr(
        f"sha2(string(id), 256) AS {PATIENT}",
        "2024 AS payment_year",
        f"int(id % 6 = 0) AS {LABEL}",
    )
    hashed_rows = collect_sorted_rows(
        examples_df.selectExpr(
            LABEL, f"xxhash64(42, {PATIENT}, payment_year) AS draw", PATIENT
        )
    )
    holdout_patients = {
        patient
        for _, _, patient in hashed_rows[: 50 * percent]
        + hashed_rows[5000:][: 10 * percent]
    }
    row_counts = []

    def track_window_input_counts(method):
        def wrapper(df: DataFrame, *columns) -> DataFrame:
            if PATIENT in df.columns and " OVER " in str(columns):
                row_counts.append(df.count())
            return method(df, *columns)

        return wrapper

    for name in ("withColumn", "withColumns"):
        monkeypatch.setattr(
            type(examples_df),
            name,
            track_window_input_counts(getattr(type(examples_df), name)),
        )
    split_rows = collect_sorted_rows(
        split_by_label(examples_df, percent), PATIENT, "split_name"
    )
    assert split_rows == sorted(
        (patient, "test" if patient in holdout_patients else "train")
        for _, _, patient in hashed_rows
    )
    assert len(row_counts) == 1 and row_counts[0] < 100
