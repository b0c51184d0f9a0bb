"""Tests for the streaming queries. Each query stops after every delivery and restarts from its checkpoint."""

from collections.abc import Callable
from decimal import Decimal

import pytest

from claimloom.operators.demographics import demographics
from claimloom.operators.staging import staged_beneficiaries
from claimloom.sources.feed import read_feed, stream_feed
from claimloom.sources.lake import Gold, silver_table
from claimloom.streaming import intake, upserts
from claimloom.streaming.progress import StreamConfig
from tests.samples import (
    SALT,
    make_claim,
    list_data_files,
    create_enrollment_df,
    create_feed_df,
    hash_patient_id,
    person,
    collect_sorted_rows,
    create_sample_lookups,
)


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    """Return a function that writes claims to the input directory and runs a streaming query until they are processed."""

    def write_and_process(start_query: Callable, *claims: dict) -> None:
        input_dir = str(tmp_path / "inbox")
        if claims:
            create_feed_df(spark, *claims).coalesce(1).write.json(
                input_dir, mode="append"
            )
        assert start_query(
            stream_feed(spark, input_dir), StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination(300)

    return write_and_process


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def remove_last_batch_commit(tmp_path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch was written but before it was committed."""
    commits_dir = tmp_path / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_land_stream_writes_each_row_exactly_once(spark, deliver, output, tmp_path):
    def start_query(feed_df, config):
        return intake.land_stream(feed_df, output, config, page_size=2)

    first_batch = [
        make_claim(1),
        make_claim(1),
        make_claim(2, None, "", updated_at=None),
    ]
    second_batch = [make_claim(1)]
    deliver(start_query, *first_batch)
    deliver(start_query, *second_batch)
    remove_last_batch_commit(tmp_path)
    deliver(start_query)
    assert collect_sorted_rows(read_feed(spark, output, "json")) == collect_sorted_rows(
        create_feed_df(spark, *first_batch, *second_batch)
    )
    assert sorted(
        len(page.read_text().splitlines()) for page in list_data_files(output)
    ) == [1, 1, 2]


def test_deduplicate_stream_drops_duplicates_and_keeps_corrections_after_restart(
    spark, deliver, output
):
    def start_query(feed_df, config):
        return intake.deduplicate_stream(feed_df, output, SALT, config)

    original_conf = dict(spark.conf.getAll)
    deliver(
        start_query,
        make_claim(1),
        make_claim(1),
        make_claim(2, ""),
        make_claim(3, updated_at="2030-01-01T00:00:00"),
    )
    deliver(start_query, make_claim(1), make_claim(4, updated_at="2001-01-01T00:00:00"))
    assert collect_sorted_rows(
        spark.read.parquet(output), "feed_seq", "patient_id_hash"
    ) == [(n, hash_patient_id("P1")) for n in (1, 3, 4)]
    assert dict(spark.conf.getAll) == original_conf


def test_monitor_quality_counts_late_rows_by_event_date(
    spark, deliver, output, tmp_path
):
    def start_query(feed_df, config):
        return intake.monitor_quality(feed_df, output, config)

    deliver(
        start_query,
        make_claim(1, start="", clm_pmt_amt="-5"),
        make_claim(2, updated_at="2030-01-01T00:00:00"),
    )
    deliver(start_query, make_claim(3, "", start=""), make_claim(4, updated_at="never"))
    remove_last_batch_commit(tmp_path)
    deliver(start_query)
    expected = [
        ("2024-02-01", 2, 1, 1, 1),
        ("2030-01-01", 1, 0, 0, 0),
        ("unknown", 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(intake.read_daily_quality(spark, output)) == expected


def test_upsert_silver_keeps_highest_ranked_version_across_batches(
    spark, deliver, output, tmp_path
):
    silver = silver_table(spark, output)

    def start_query(feed_df, config):
        return upserts.upsert_silver(feed_df, silver, SALT, config)

    deliver(
        start_query,
        make_claim(5, claim_id="A"),
        make_claim(6, claim_id="B", start=None),
        make_claim(7, claim_id="C"),
    )
    deliver(
        start_query,
        make_claim(1, claim_id="A"),
        make_claim(2, claim_id="B", start="20230101"),
    )
    remove_last_batch_commit(tmp_path)
    deliver(start_query)
    silver_rows = collect_sorted_rows(
        silver.read(), "claim_id", "feed_seq", "claim_year"
    )
    assert silver_rows == [("A", 5, 2024), ("B", 2, 2023), ("C", 7, 2024)]


def test_late_claim_creates_updates_and_retracts_readmission_alert_for_another_claim(
    spark, deliver, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_COMPACTION", 3)
    alerts = upserts.alerts_table(spark, output)

    def start_query(feed_df, config):
        return upserts.track_readmissions(
            feed_df, str(tmp_path / "stays"), alerts, SALT, config
        )

    def deliver_and_collect_alerts(*claims: dict) -> list[tuple]:
        deliver(start_query, *claims)
        return collect_sorted_rows(
            alerts.read(), "claim_id", "prev_claim_id", "gap_days"
        )

    assert (
        deliver_and_collect_alerts(make_claim(1, "P1", "later", "20240110", "20240111"))
        == []
    )
    assert deliver_and_collect_alerts(
        make_claim(2, "P1", "earlier", "20231201", "20231231")
    ) == [("later", "earlier", 10)]
    assert deliver_and_collect_alerts(
        make_claim(3, "P1", "earlier", "20231201", "20231230")
    ) == [("later", "earlier", 11)]
    assert (
        deliver_and_collect_alerts(
            make_claim(4, "P1", "earlier", "20231201", "20231202")
        )
        == []
    )
    assert collect_sorted_rows(
        silver_table(spark, str(tmp_path / "stays")).read(), "feed_seq"
    ) == [(1,), (3,), (4,)]


def test_later_claim_suppresses_hcc_and_its_correction_restores_it(
    spark, deliver, output, tmp_path
):
    demographics_df = demographics(
        staged_beneficiaries(
            create_enrollment_df(spark, person("P1"), person("no claims")), SALT
        )
    )
    scores_table = Gold(spark, output)["patient_risk_scores"]

    def start_query(feed_df, config):
        return upserts.track_scores(
            feed_df,
            str(tmp_path / "claims"),
            scores_table,
            demographics_df,
            create_sample_lookups(spark),
            SALT,
            config,
        )

    def deliver_and_collect_weights(*claims: dict) -> list[Decimal]:
        deliver(start_query, *claims)
        return [
            weight
            for (weight,) in collect_sorted_rows(scores_table.read(), "disease_weight")
        ]

    assert deliver_and_collect_weights(make_claim(1, claim_id="A", codes=["D2"])) == [
        0,
        Decimal("0.2"),
    ]
    assert deliver_and_collect_weights(make_claim(2, claim_id="B", codes=["D1"])) == [
        0,
        1,
    ]
    remove_last_batch_commit(tmp_path)
    assert deliver_and_collect_weights() == [0, 1]
    assert deliver_and_collect_weights(
        make_claim(3, claim_id="B", start="20230101", codes=["D1"])
    ) == [0, Decimal("0.2")]
