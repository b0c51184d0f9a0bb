"""Tests for change feed pagination and backfilling missing update timestamps."""

import pytest

from claimloom.operators import changes, ordering
from tests.samples import make_claim, create_feed_df, collect_sorted_rows


@pytest.mark.parametrize("numbers_per_task", [10, 1000])
def test_pagination_returns_each_changed_row_exactly_once(
    spark, monkeypatch, numbers_per_task
):
    monkeypatch.setattr(changes, "NUMBERS_PER_TASK", numbers_per_task)
    monkeypatch.setattr(ordering, "SMALLEST_BLOCK", 4)
    feed_seqs = sorted([*range(0, 900, 9), *[333] * 50])
    excluded_claims = [
        make_claim(1, updated_at="2024-01-01T00:00:00"),
        make_claim(2, updated_at="2025"),
        make_claim(3, updated_at=None),
    ]
    feed_df = create_feed_df(
        spark,
        *(make_claim(feed_seq) for feed_seq in reversed(feed_seqs)),
        *excluded_claims
    )
    pages = [
        changes.get_changes_page(feed_df, "2024-01-01T00:00:00", page, 40)
        for page in range(1, 6)
    ]
    rows_by_page = [
        collect_sorted_rows(
            page, "row_position", "feed_seq", "total_records", "total_pages"
        )
        for page in pages
    ]
    assert [len(page) for page in rows_by_page] == [40, 40, 40, 30, 0]
    assert sum(rows_by_page, []) == [
        (position, feed_seq, 150, 4)
        for position, feed_seq in enumerate(feed_seqs, start=1)
    ]


@pytest.mark.parametrize(("page", "page_size"), [(0, 100), (1, 0), (1, 1001)])
def test_rejects_out_of_range_page_or_page_size(spark, page, page_size):
    with pytest.raises(ValueError):
        changes.get_changes_page(create_feed_df(spark), None, page, page_size)


def test_backfilled_timestamps_are_one_minute_apart_regardless_of_dst(spark):
    feed_df = create_feed_df(
        spark,
        make_claim(9, updated_at=""),
        make_claim(5),
        make_claim(2, updated_at=None),
        make_claim(2, updated_at=None),
    )
    assert collect_sorted_rows(
        changes.backfill_timestamps(feed_df, "2026-03-08T01:59:00")
    ) == [
        (2, "2026-03-08T01:59:00", True),
        (5, "2024-02-01T00:00:00", False),
        (9, "2026-03-08T02:00:00", True),
    ]
