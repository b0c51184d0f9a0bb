"""Tests for incremental loads and watermark tracking."""

from functools import partial
from itertools import count

import pytest

from claimloom.errors import DataQualityError
from claimloom.jobs.delta_load import load_delta, load_missed_records, read_watermark
from claimloom.sources.feed import read_feed
from tests.samples import (
    make_claim,
    list_data_files,
    create_feed_df,
    collect_sorted_rows,
)
from tests.stops import run_with_crash_at_write

EARLY_CLAIMS = [
    make_claim(feed_seq, updated_at=f"2026-01-0{feed_seq}T00:00:00")
    for feed_seq in (1, 2, 2, 3, 3)
]
LATE_CLAIM = make_claim(4, updated_at="2026-01-03T00:00:01")


def test_each_run_loads_only_new_records(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    watermark_path = str(tmp_path / "marks")
    first_load = load_delta(
        create_feed_df(spark, *EARLY_CLAIMS, make_claim(9, updated_at="soon")).coalesce(
            1
        ),
        bronze_path,
        watermark_path,
        page_size=2,
    )
    first_pages = list_data_files(bronze_path)
    assert (first_load.records, first_load.mark) == (5, "2026-01-03T00:00:00")
    assert sorted(len(page.read_text().splitlines()) for page in first_pages) == [
        1,
        2,
        2,
    ]

    assert load_delta(
        create_feed_df(spark, *EARLY_CLAIMS), bronze_path, watermark_path
    ) == (0, None, first_load.mark)
    assert list_data_files(bronze_path) == first_pages

    assert (
        load_delta(
            create_feed_df(spark, *EARLY_CLAIMS, LATE_CLAIM),
            bronze_path,
            watermark_path,
        ).records
        == 1
    )
    assert list_data_files(bronze_path) > first_pages
    assert collect_sorted_rows(
        read_feed(spark, bronze_path, "json")
    ) == collect_sorted_rows(create_feed_df(spark, *EARLY_CLAIMS, LATE_CLAIM))


def test_retry_after_crash_at_any_step_loads_updated_feed_exactly_once(spark, tmp_path):
    updated_feed_df = create_feed_df(spark, *EARLY_CLAIMS, LATE_CLAIM)
    for step in count(1):
        bronze_path = str(tmp_path / f"bronze_{step}")
        watermark_path = str(tmp_path / f"marks_{step}")
        if not run_with_crash_at_write(
            step,
            partial(
                load_delta,
                create_feed_df(spark, *EARLY_CLAIMS),
                bronze_path,
                watermark_path,
            ),
        ):
            break
        assert read_watermark(spark, watermark_path) is None
        assert (
            load_delta(updated_feed_df, bronze_path, watermark_path).mark
            == LATE_CLAIM["updated_at"]
        )
        assert collect_sorted_rows(
            read_feed(spark, bronze_path, "json")
        ) == collect_sorted_rows(updated_feed_df)
    assert step > 3


def test_backfill_loads_late_and_null_timestamp_records_once_and_skips_new_records(
    spark, tmp_path
):
    bronze_path = str(tmp_path / "bronze")
    watermark_path = str(tmp_path / "marks")
    missed_claims = [
        make_claim(5, updated_at="2026-01-03T00:00:00"),
        make_claim(6, updated_at=None),
        make_claim(6, updated_at=None),
    ]
    updated_feed_df = create_feed_df(spark, *EARLY_CLAIMS, LATE_CLAIM, *missed_claims)
    load_delta(create_feed_df(spark, *EARLY_CLAIMS), bronze_path, watermark_path)
    assert [
        load_missed_records(updated_feed_df, bronze_path, watermark_path).records
        for _ in range(2)
    ] == [2, 0]
    assert load_delta(updated_feed_df, bronze_path, watermark_path).records == 1
    assert collect_sorted_rows(
        read_feed(spark, bronze_path, "json")
    ) == collect_sorted_rows(
        create_feed_df(spark, *EARLY_CLAIMS, LATE_CLAIM, *missed_claims[:2])
    )


def test_backfill_requires_feed_seq(spark, tmp_path):
    with pytest.raises(DataQualityError, match="feed_seq"):
        load_missed_records(
            create_feed_df(spark, make_claim(None, updated_at=None)),
            str(tmp_path / "bronze"),
            str(tmp_path / "marks"),
        )
