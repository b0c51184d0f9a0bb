"""Relationships between condition categories: co-occurrence and transitive hierarchy exclusions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
)

from claimloom.functions.measures import coalesce_zero
from claimloom.operators.conditions import condition_sets, is_active
from claimloom.schemas import MAX_CATEGORY, UNDATED_YEAR
from claimloom.session import checkpointed

_PAIR = ["parent_hcc", "excluded_hcc"]


def co_occurrence(conditions: DataFrame) -> DataFrame:
    """Compute the count and lift of each pair of active categories that co-occur in a patient-year.

    To avoid exploding a patient's conditions into pairs, each task multiplies its matrix of 0/1 flags by
    its own transpose. The resulting matrices, whose size is fixed by the model, are then summed.
    """
    pair_cols = ["category_a", "category_b"]
    count_cols = ["pair_count", "count_a", "count_b", "units"]

    # Nested functions are pickled by value, so executors don't need this package installed.
    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((MAX_CATEGORY + 1, MAX_CATEGORY + 1), np.int64)
        num_rows = 0
        for batch in batches:
            flags = np.zeros((len(batch), MAX_CATEGORY + 1))
            flags[batch["active"].value_parent_indices(), batch["active"].flatten()] = 1
            counts += (flags.T @ flags).astype(np.int64)
            num_rows += len(batch)
        a, b = np.int32(np.triu_indices_from(counts, 1))
        yield pa.record_batch(
            [a, b, counts[a, b], counts[a, a], counts[b, b], [num_rows] * len(a)],
            pair_cols + count_cols,
        )

    sets = condition_sets(
        conditions.filter(is_active() & (col("claim_year") != UNDATED_YEAR))
    ).select("active")
    schema = ", ".join(
        [f"{name} int" for name in pair_cols]
        + [f"{name} bigint" for name in count_cols]
    )
    totals = (
        sets.mapInArrow(count_partition_pairs, schema)
        .groupBy(*pair_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    lift = (
        col("pair_count").cast("double")
        * col("units")
        / (col("count_a").cast("double") * col("count_b"))
    )
    return totals.filter(col("pair_count") > 0).withColumn("lift", lift).drop("units")


def transitive_closure(hierarchy: DataFrame) -> DataFrame:
    """Return every ancestor-descendant pair in the hierarchy, with the shortest path length as ``min_steps``.

    Each iteration self-joins the known paths, doubling the search depth. Once no shortest path reaches
    that depth, no longer one can exist, so the loop terminates even if the hierarchy has cycles.
    """
    paths = hierarchy.select(*_PAIR, lit(1).alias("min_steps"))
    depth = 1
    while not paths.filter(col("min_steps") == depth).isEmpty():
        prefixes = paths.toDF("parent_hcc", "via", "head")
        suffixes = paths.toDF("via", "excluded_hcc", "tail")
        joined = prefixes.join(suffixes, "via").select(
            *_PAIR, (col("head") + col("tail")).alias("min_steps")
        )
        paths = checkpointed(
            paths.union(joined)
            .groupBy(*_PAIR)
            .agg(F.min("min_steps").alias("min_steps"))
        )
        depth *= 2
    return paths


def unsuppressed_implied_pairs(
    conditions: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """For each ancestor-descendant pair, count the patient-years that have both and leave the descendant active."""
    pairs = transitive_closure(hierarchy)
    # Conditions contain only scored categories, so both the row count and array length are at most MAX_CATEGORY.
    ancestors = (
        pairs.filter(
            col("parent_hcc").between(1, MAX_CATEGORY)
            & col("excluded_hcc").between(1, MAX_CATEGORY)
        )
        .groupBy("excluded_hcc")
        .agg(collect_list("parent_hcc").alias("ancestors"))
    )
    unsuppressed = conditions.filter(is_active() & (col("claim_year") != UNDATED_YEAR))
    unsuppressed_counts = (
        unsuppressed.join(
            broadcast(ancestors), col("cc_category") == col("excluded_hcc")
        )
        .withColumn("parent_hcc", explode(array_intersect("ancestors", "shown")))
        .groupBy(*_PAIR)
        .count()
    )
    return pairs.join(unsuppressed_counts, _PAIR, "left").select(
        *_PAIR,
        "min_steps",
        (col("min_steps") == 1).alias("is_listed"),
        coalesce_zero("count").alias("leaking_patient_years"),
    )
