"""Tests for the two-pass shuffle: no data loss, balanced shards, and a deterministic order uncorrelated with input."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimloom.llm import sharding
from claimloom.llm.sharding import fisher_yates, shuffle_into_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.samples import (
    list_data_files,
    create_df,
    collect_sorted_rows,
    without_broadcasts,
)


def collect_ordered_doc_ids(sharded_df) -> list[int]:
    return [
        doc_id
        for _, _, doc_id in collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
    ]


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(1)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(counts) == 24 and all(410 < count < 590 for count in counts.values())
    assert (fisher_yates(0, rng), fisher_yates(1, rng)) == ([], [0])


def test_shards_are_balanced_contiguous_shuffled_and_written_in_order(spark, tmp_path):
    documents_df = create_documents_df(
        spark, ["a copy"] * 700 + [f"text {i}" for i in range(1303)]
    )
    sharded_df = shuffle_into_shards(
        documents_df, str(tmp_path / "first"), 5, bucket_bytes=8000
    )
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    ordered_ids = collect_ordered_doc_ids(sharded_df)
    shard_sizes = Counter(shard for shard, _ in positions)
    assert sorted(shard_sizes.values()) == [400, 400, 401, 401, 401]
    assert positions == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]
    assert sorted(ordered_ids) == list(range(2003))
    assert (
        abs(np.corrcoef(ordered_ids, range(2003))[0, 1]) < 0.08
        and 0.47 < (np.diff(ordered_ids) > 0).mean() < 0.53
    )
    assert [
        doc_id
        for path in sorted(list_data_files(tmp_path / "first"))
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == ordered_ids

    assert (
        collect_ordered_doc_ids(
            shuffle_into_shards(
                documents_df.repartition(3),
                str(tmp_path / "again"),
                5,
                bucket_bytes=8000,
            )
        )
        == ordered_ids
    )
    assert (
        collect_ordered_doc_ids(
            shuffle_into_shards(
                documents_df, str(tmp_path / "reseeded"), 5, seed=1, bucket_bytes=8000
            )
        )
        != ordered_ids
    )


def test_preserves_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None if n % 3 else n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    edge_case_df = add_conflicting_columns(
        create_df(spark, rows * 2, DOCUMENTS_SCHEMA),
        "shard",
        "SLOT",
        "bucket",
        "digest",
    )
    sharded_df = shuffle_into_shards(edge_case_df, str(tmp_path / "shards"), 3)
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        edge_case_df.drop("shard", "slot").collect()
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(3) for slot in range(8)
    ]


def test_bucket_size_is_bounded_with_skewed_keys_and_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def shuffle_with_row_limit(row_count: int, rng: np.random.Generator) -> list[int]:
        if row_count > 400:
            raise MemoryError(f"a bucket of {row_count} rows")
        return fisher_yates(row_count, rng)

    monkeypatch.setattr(sharding, "fisher_yates", shuffle_with_row_limit)
    rows = [(7, "one row")] * 5000 + [
        (doc_id, f"text {n}") for n in range(1000) for doc_id in (None, n)
    ]
    skewed_df = create_df(spark, rows, "doc_id long, text string")
    sharded_df = shuffle_into_shards(
        skewed_df, str(tmp_path / "first"), 4, bucket_bytes=6000
    )
    assert Counter(
        map(tuple, sharded_df.select("doc_id", "text").collect())
    ) == Counter(rows)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(1750)
    ]

    with without_broadcasts(spark):
        rerun_df = shuffle_into_shards(
            skewed_df.repartition(3), str(tmp_path / "again"), 4, bucket_bytes=6000
        )
    assert set(rerun_df.collect()) == set(sharded_df.collect())


@pytest.mark.parametrize("count", [0, 2])
def test_omits_empty_shards_when_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_df = shuffle_into_shards(
        create_documents_df(spark, ["text"] * count), str(tmp_path / "shards"), 4
    )
    assert collect_sorted_rows(sharded_df, "slot") == [(0,)] * count


def test_does_not_overwrite_existing_output_directory(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        shuffle_into_shards(create_documents_df(spark, ["text"]), str(tmp_path), 1)
