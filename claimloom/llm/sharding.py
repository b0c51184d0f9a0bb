"""Two-pass shuffle of a corpus into training shards.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates and writes it. Concatenated, the buckets form a uniformly random
permutation of all records, and the shards are equal-sized contiguous ranges of that permutation.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructType

from claimloom.llm.frames import NARROW_ROW_BYTES, Lookup, Materializer
from claimloom.operators.ordering import running_sum, with_running_aggregates
from claimloom.schemas import quoted
from claimloom.session import shuffle_partitions, workspace

FIELD_BYTES = 8
# Skew threshold: rows with the same key share a bucket unless they would fill more than this fraction of it.
CROWDED_SHARE = 1 / 8
COPIES_AT_ONCE = 4096


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    indices = np.arange(count - 1, 0, -1)
    for i, j in zip(
        indices.tolist(), rng.integers(0, indices + 1).tolist(), strict=True
    ):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _cast_columns_to_string(records: DataFrame) -> list[Column]:
    return [col(quoted(name)).cast("string") for name in records.columns]


def _digest(records: DataFrame) -> Column:
    """Hash the whole row. Each value is paired with a null flag because ``xxhash64`` skips nulls."""
    return xxhash64(
        *(
            part
            for column in _cast_columns_to_string(records)
            for part in (column.isNull(), column)
        )
    )


def _estimate_row_bytes(records: DataFrame) -> Column:
    fields = zip(_cast_columns_to_string(records), records.schema, strict=True)
    lengths = [
        zeroifnull(octet_length(column))
        for column, f in fields
        if not isinstance(f.dataType, NumericType)
    ]
    return sum(lengths, lit(FIELD_BYTES * len(records.columns)).cast("long"))


def _assign_row_shuffle_keys(rows: DataFrame) -> DataFrame:
    """Salt the shuffle key (``ticket``) so that each row has its own.

    Identical rows are collapsed for the shuffle, then expanded and numbered in chunks across many tasks.
    """
    last_index = col("count") - 1
    chunks = rows.groupBy("ticket", "digest", "record").count()
    chunks = chunks.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(COPIES_AT_ONCE)))
    )
    copy_indices = sequence(
        "first", least(col("first") + COPIES_AT_ONCE - 1, last_index)
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(rows.sparkSession), "digest", "first"
    )
    copies = repartitioned.withColumn("copy", explode(copy_indices))
    return copies.select(
        xxhash64("ticket", "digest", "copy").alias("ticket"), "digest", "record"
    )


def _bucket_offsets(row_counts: DataFrame, num_buckets: int) -> DataFrame:
    """Return each bucket's starting row offset and the total row count across all buckets."""
    bucket_counts = row_counts.groupBy("bucket").agg(F.sum("count").alias("count"))
    counts_with_block = bucket_counts.withColumn(
        "block", floor(col("bucket") / math.isqrt(num_buckets))
    )
    return with_running_aggregates(
        counts_with_block, order=["bucket"], rows=running_sum("count")
    )


def _partition_into_buckets(
    records: DataFrame,
    shuffle_key: Column,
    min_buckets: int,
    bucket_bytes: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Bucket by ``shuffle_key``, returning co-partitioned rows (``record``, ``digest``) and bucket offsets."""
    rows = records.select(
        shuffle_key.alias("ticket"),
        _digest(records).alias("digest"),
        struct("*").alias("record"),
    )
    row_sizes = records.select(
        shuffle_key.alias("ticket"), _estimate_row_bytes(records).alias("bytes")
    )
    key_stats = materialize(
        row_sizes.groupBy("ticket").agg(
            F.count("*").alias("count"), F.sum("bytes").alias("bytes")
        )
    )
    is_skewed = (col("count") > 1) & (col("bytes") > CROWDED_SHARE * bucket_bytes)
    total_bytes, num_skewed_keys = key_stats.agg(
        zeroifnull(F.sum("bytes")), count_if(is_skewed)
    ).first()
    key_counts = key_stats.filter(~is_skewed).select("ticket", "count")
    if num_skewed_keys:
        skewed_keys = Lookup(
            key_stats.filter(is_skewed).select("ticket"),
            num_skewed_keys * NARROW_ROW_BYTES,
        )
        salted_rows = materialize(
            _assign_row_shuffle_keys(
                skewed_keys.join_to(rows, "ticket", "left_semi", ["digest"])
            )
        )
        rows = skewed_keys.join_to(rows, "ticket", "left_anti", ["digest"]).union(
            salted_rows
        )
        key_counts = key_counts.union(salted_rows.select("ticket", lit(1)))

    num_buckets = max(min_buckets, math.ceil(total_bytes / bucket_bytes))
    bucket = pmod("ticket", lit(num_buckets)).cast("int").alias("bucket")
    cogroup_inputs = rows.select(bucket, "digest", "record"), _bucket_offsets(
        key_counts.select(bucket, "count"), num_buckets
    )
    return tuple(df.repartitionById(num_buckets, "bucket") for df in cogroup_inputs)


def shuffle_into_shards(
    records: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write all records to a new ``output_dir`` as Parquet partitioned by ``shard``, and return the written data.

    Each record gets a ``shard`` and a ``slot``, consecutive from 0, replacing any existing columns with these names.
    Shard row counts differ by at most one, and reading a shard's files in name order yields its slots in order.
    The order is deterministic for the same records, seed and bucket size, regardless of input partitioning.

    All rows are preserved, including nulls and duplicates. Rows are bucketed by a hash of ``key``. Skewed keys,
    including null, are salted per row, even for identical rows. With fewer rows than shards, or empty input, some
    shards aren't written. Sizing the buckets takes an extra pass over the records, so materialize them first.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError(
            "there must be at least one shard, and the seed can't be negative"
        )
    records = records.drop("shard", "slot")

    def shuffle_bucket(rows: pa.Table, offset: pa.Table) -> pa.Table:
        (bucket_info,) = offset.to_pylist()
        rng = np.random.default_rng([seed, bucket_info["bucket"]])
        # Input order is nondeterministic, so sort first to make task retries write the same output.
        order = pc.sort_indices(rows["digest"]).take(fisher_yates(len(rows), rng))
        global_positions = bucket_info["rows_before"] + np.arange(len(rows))
        shard_offsets = np.array(
            [
                -(-bucket_info["rows_overall"] * shard // num_shards)
                for shard in range(num_shards)
            ]
        )
        shard = (
            np.searchsorted(shard_offsets, global_positions, "right").astype(np.int32)
            - 1
        )
        return pa.table(
            {
                "record": rows["record"].take(order),
                "slot": global_positions - shard_offsets[shard],
                "shard": shard,
            }
        )

    with workspace(records.sparkSession) as materialize:
        bucketed, offsets = _partition_into_buckets(
            records,
            xxhash64(lit(seed).cast("long"), *key),
            num_shards,
            bucket_bytes,
            materialize,
        )
        schema = (
            StructType()
            .add(bucketed.schema["record"])
            .add("slot", "long")
            .add("shard", "integer")
        )
        cogrouped = bucketed.groupBy("bucket").cogroup(offsets.groupBy("bucket"))
        sharded = cogrouped.applyInArrow(shuffle_bucket, schema).select(
            "record.*", "slot", "shard"
        )
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir, compression="zstd")
    return records.sparkSession.read.schema(sharded.schema).parquet(output_dir)
