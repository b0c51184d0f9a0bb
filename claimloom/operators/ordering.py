"""Running aggregates and lag over window partitions that are too large for a single task.

Rows are range-partitioned into consecutive blocks. Window functions run on the blocks in parallel, and
only one row per block carries state from one block to the next.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lit,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from claimloom.functions.measures import coalesce_zero
from claimloom.session import shuffle_partitions

BLOCKS_PER_TASK = 16
MAX_BLOCKS = 16_384
# Minimum average block size in rows: only one in this many rows is sampled as a boundary candidate.
SMALLEST_BLOCK = 64


def block_count(spark: SparkSession) -> int:
    """Return a block count high enough to balance load across tasks, yet low enough for one task to hold a row of each."""
    return min(BLOCKS_PER_TASK * shuffle_partitions(spark), MAX_BLOCKS)


def _sample_block_boundaries(keys: DataFrame, by: Sequence[str]) -> list[dict]:
    """Sample up to ``MAX_BLOCKS`` sorted boundary keys. They affect load balancing only, not results.

    Candidates are sampled on the last key column alone, so Spark can apply the filter at the scan. They are
    hashed into buckets, and one is picked from each. A ``by`` group sampled only once needs no split.
    """
    num_buckets = block_count(keys.sparkSession) - 1
    candidates = keys.filter(
        shiftrightunsigned(xxhash64(keys.columns[-1]), 32) < 2**32 // SMALLEST_BLOCK
    )
    key_hash = xxhash64(*keys.columns)
    key = col("key")
    sampled = candidates.groupBy(pmod(key_hash, lit(num_buckets))).agg(
        min_by(struct(*keys.columns), key_hash).alias("key")
    )
    is_json_safe = from_json(to_json(key), keys.schema) == key
    boundaries = json.loads(
        sampled.filter(is_json_safe)
        .agg(to_json(sort_array(collect_list(key))))
        .first()[0]
    )
    groups = [tuple(boundary[name] for name in by) for boundary in boundaries]
    samples_per_group = Counter(groups)
    return [
        boundary
        for boundary, group in zip(boundaries, groups, strict=True)
        if samples_per_group[group] > 1
    ]


def assign_range_blocks(
    rows: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``block`` id that increases with ``order`` and splits large ``by`` groups into similarly sized ranges.

    The key columns must be non-null. ``closes_block`` flags the rows on a block's upper boundary.
    """
    keys = rows.select(*by, *order)
    boundaries = _sample_block_boundaries(keys, by)
    key = col("_key")
    block = col("block")

    def get_boundary(candidates: list[dict]) -> Column:
        return get(
            from_json(lit(json.dumps(candidates)), ArrayType(keys.schema)), block
        )

    # Binary search for the number of boundaries before each row. Each step determines one bit of the block id.
    with_blocks = rows.withColumns({"_key": struct(*keys.columns), "block": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        is_after_boundary = get_boundary(boundaries[2**bit - 1 :: 2 ** (bit + 1)]) < key
        with_blocks = with_blocks.withColumn(
            "block", 2 * block + when(is_after_boundary, 1).otherwise(0)
        )
    return with_blocks.withColumn(
        "closes_block", get_boundary(boundaries).eqNullSafe(key)
    ).drop("_key")


class RunningAggregate(NamedTuple):
    """An aggregate over ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce_zero(left) + coalesce_zero(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null before the first value."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    /,
    *,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    **measures: RunningAggregate,
) -> DataFrame:
    """Compute each measure over all preceding rows in the row's ``by`` group, and over the whole group.

    A measure called ``name`` adds the columns ``name_before`` and ``name_overall``. The input needs a ``block``
    column of bounded cardinality that is non-decreasing in ``order``. ``block`` and ``by`` must be non-null.
    """
    keys = [*by, "block"]
    block_window = Window.partitionBy(*by).orderBy("block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    subtotals = []
    cross_block_cols = []
    in_block_cols = {}
    combined_cols = {}
    for name, (value, aggregate, combine) in measures.items():
        subtotals.append(aggregate(value).alias(name))
        cross_block_cols.append(
            aggregate(name).over(preceding_blocks).alias(f"_{name}_carried")
        )
        cross_block_cols.append(
            aggregate(name).over(all_blocks).alias(f"{name}_overall")
        )
        in_block_cols[f"{name}_before"] = aggregate(value).over(preceding_rows)
        combined_cols[f"{name}_before"] = combine(
            col(f"_{name}_carried"), col(f"{name}_before")
        )

    block_aggregates = (
        rows.groupBy(*keys).agg(*subtotals).select(*keys, *cross_block_cols)
    )
    joined = (
        rows.withColumns(in_block_cols)
        .join(block_aggregates, keys)
        .withColumns(combined_cols)
    )
    return joined.drop(*(f"_{name}_carried" for name in measures))


def with_lag(
    rows: DataFrame, *, by: Sequence[str], order: Sequence[str], **lag_columns: str
) -> DataFrame:
    """Apply ``lag`` within ``by`` groups of any size. Each ``new_name=column`` adds the previous row's value.

    ``by`` and ``order`` together must uniquely identify a row. The last row of each block is replicated to the
    next block as its first row's predecessor, so a single shuffle is enough. The result includes the columns
    added by ``assign_range_blocks`` and is partitioned by ``by`` and ``block``.
    """
    source_block = col("_home")
    with_blocks = assign_range_blocks(rows, order, by).withColumnRenamed(
        "block", "_home"
    )
    replicated = with_blocks.withColumn(
        "block",
        explode(sequence(source_block, source_block + col("closes_block").cast("int"))),
    )
    window = Window.partitionBy(*by, "block").orderBy(*order)
    lagged = replicated.withColumns(
        {name: lag(column).over(window) for name, column in lag_columns.items()}
    )
    return lagged.filter(col("block") == source_block).drop("_home")
