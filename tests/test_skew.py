"""Tests that the skew-handling helpers return the same results as the equivalent standard Spark operations."""

from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id

from claimloom.operators import ordering
from claimloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)
from claimloom.operators.ordering import (
    assign_range_blocks,
    running_max,
    running_sum,
    with_running_aggregates,
    with_lag,
)
from claimloom.session import stored
from tests.samples import create_df, collect_sorted_rows, setting, without_broadcasts


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the key "hot" and the same day."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 > 1 THEN string(id % 997) END AS key"
    return spark.range(30_000).selectExpr(
        "id", key_expr, "IF(id % 3 = 0, 0, id % 50) AS day"
    )


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(ordering, "SMALLEST_BLOCK", 1)


@pytest.fixture
def no_broadcasts(spark):
    with without_broadcasts(spark):
        yield


def test_assign_range_blocks_splits_hot_key_within_single_day(skewed):
    block_counts_df = (
        assign_range_blocks(skewed.dropna(), ["day", "id"], by=["key"])
        .groupBy("key", "block")
        .count()
    )
    assert block_counts_df.agg(F.max("count")).first()[0] < 2_000


def test_with_lag_matches_window_lag(skewed):
    df = skewed.dropna()
    expected_df = df.withColumn(
        "before", lag("id").over(Window.partitionBy("key").orderBy("day", "id"))
    )
    actual_df = with_lag(df, by=["key"], order=["day", "id"], before="id")
    assert collect_sorted_rows(actual_df, "id", "before") == collect_sorted_rows(
        expected_df, "id", "before"
    )


def test_with_lag_handles_edge_case_values_at_block_boundaries(spark, tiny_blocks):
    names = [
        text.encode()
        for text in ("", " ", '"', "\\", "\n", "\0", "é", "\uff5e", "\U0001f3e5")
    ]
    names += [b"\xff", b"\xfe"]
    days = [date.min, date(1582, 10, 10), date(2024, 2, 29), date.max]
    sort_keys = sorted((day, name) for day in days for name in names)
    df = create_df(
        spark,
        [(index, *key) for index, key in enumerate(sort_keys)],
        "place int, day date, name binary",
    )
    string_df = df.withColumn("name", col("name").cast("string"))
    lagged_df = with_lag(string_df, by=[], order=["day", "name"], before="place")
    assert collect_sorted_rows(lagged_df, "place", "before") == [
        (index, index - 1 if index else None) for index in range(len(sort_keys))
    ]


def test_running_aggregates_accumulate_across_blocks(spark, tiny_blocks):
    values = [i * 7919 % 1000 - 300 for i in range(500)]
    df = create_df(
        spark,
        [(index**7 - 2**62, value) for index, value in enumerate(values)],
        "place bigint, value int",
    )
    blocks_df = assign_range_blocks(df, ["place"])
    aggregated_df = with_running_aggregates(
        blocks_df,
        order=["place"],
        total=running_sum("value"),
        peak=running_max("value"),
    )
    _, running_totals, running_maxima, grand_totals = zip(
        *collect_sorted_rows(
            aggregated_df, "place", "total_before", "peak_before", "total_overall"
        )
    )
    assert list(running_totals) == [0, *accumulate(values[:-1])]
    assert list(running_maxima) == [None, *accumulate(values[:-1], max)]
    assert set(grand_totals) == {sum(values)}


def test_fits_broadcast_respects_threshold(spark):
    df = stored(spark.range(10_000).selectExpr("sha2(string(id), 256) AS key"))
    assert fits_broadcast(df)
    with setting(spark, BROADCAST_LIMIT_SETTING, "100000"):
        assert not fits_broadcast(df)


def test_fits_broadcast_uses_uncompressed_string_size(spark):
    df = stored(
        spark.range(5000, numPartitions=1).selectExpr("id", "repeat('x', 1000) AS text")
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, "4000000"):
        assert fits_broadcast(df.select("id")) and not fits_broadcast(df.select("text"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_without_broadcast_matches_standard_join(
    spark, skewed, no_broadcasts, how
):
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("5", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, ["key"], how))


def test_join_lookup_without_broadcast_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcasts
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = join_lookup(
            skewed, create_df(spark, [("hot",)], "key string"), ["key"]
        )
        partition_counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 3_000


def test_join_lookup_without_broadcast_plans_single_join(
    spark, skewed, no_broadcasts, capsys
):
    join_lookup(skewed, create_df(spark, [("hot",)], "key string"), ["key"]).explain()
    assert capsys.readouterr().out.count("Join") == 1
