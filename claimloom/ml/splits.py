"""Deterministic splits of the training set, and class balance statistics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    explode,
    greatest,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from claimloom.functions.measures import safe_divide, integer_divide
from claimloom.operators.joins import join_lookup
from claimloom.operators.ordering import block_count
from claimloom.operators.readmissions import LABEL
from claimloom.schemas import PATIENT, PATIENT_PAYMENT_YEAR
from claimloom.session import checkpointed, stored

SEED = 42
HOLDOUT_PERCENT = 20
TRAIN, TEST = "train", "test"


def label_counts() -> list[Column]:
    """Return the aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    ]


class LabelCounts(NamedTuple):
    """Row counts per label."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, examples_df: DataFrame) -> "LabelCounts":
        """Count the labels in ``examples_df``."""
        return cls(*examples_df.agg(*label_counts()).first())

    @property
    def rows(self) -> int:
        """The total row count."""
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.positives > 0 and self.negatives > 0

    @property
    def positive_weight(self) -> float:
        """The class weight that gives the positives the same total weight as the negatives."""
        return self.negatives / max(self.positives, 1)


def _holdout_size(row_count: Column, holdout_percent: int) -> Column:
    return integer_divide(row_count * holdout_percent + 50, 100)


def _remaining_holdout_quota(blocked_df: DataFrame, holdout_percent: int) -> DataFrame:
    """Return ``block_rows`` and the holdout quota left after earlier blocks (``room``), per label and block."""
    sizes_df = blocked_df.groupBy(LABEL, "block").agg(count("*").alias("block_rows"))
    block_rows = col("block_rows")
    label_window = Window.partitionBy(LABEL)
    preceding_rows = F.sum(block_rows).over(label_window.orderBy("block")) - block_rows
    return sizes_df.withColumn(
        "room",
        _holdout_size(F.sum(block_rows).over(label_window), holdout_percent)
        - preceding_rows,
    )


def split_by_label(
    examples_df: DataFrame, holdout_percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split_name``, with ``holdout_percent`` of each label, to the nearest row, in ``test``.

    The rows with the lowest hash of key and seed are held out, so neither row order nor task retries
    change the split. Only the hash block containing each label's holdout boundary is shuffled and ranked.
    """
    row_hash = xxhash64(lit(seed), *PATIENT_PAYMENT_YEAR)
    # Hashes are uniformly distributed, so their leading bits give evenly sized blocks.
    block = shiftright(
        row_hash, 64 - (block_count(examples_df.sparkSession) - 1).bit_length()
    )
    blocked_df = checkpointed(examples_df).withColumn("block", block)
    keys = [LABEL, "block"]
    with_quota_df = join_lookup(
        blocked_df,
        stored(_remaining_holdout_quota(blocked_df, holdout_percent)),
        keys,
        spread_by=PATIENT_PAYMENT_YEAR,
    )
    is_boundary_block = col("room").between(1, col("block_rows") - 1)
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(row_hash, *PATIENT_PAYMENT_YEAR)
    )
    # A non-boundary block falls entirely within one split, so all its rows can use rank 1.
    non_boundary_df = with_quota_df.filter(~is_boundary_block).withColumn(
        "rank", lit(1)
    )
    ranked_df = non_boundary_df.unionByName(
        with_quota_df.filter(is_boundary_block).withColumn("rank", rank)
    )
    is_held_out = col("rank") <= col("room")
    return ranked_df.select(
        *examples_df.columns,
        when(is_held_out, TEST).otherwise(TRAIN).alias("split_name")
    )


def patient_fold(num_folds: int) -> Column:
    """Assign a fold from the patient key alone, so all of a patient's years are in the same fold."""
    return (conv(col(PATIENT).substr(1, 8), 16, 10).cast("bigint") % num_folds).cast(
        "int"
    )


def label_balance(
    examples_df: DataFrame, holdout_percent: int = HOLDOUT_PERCENT
) -> DataFrame:
    """Return label counts for ``all`` rows and for each split. Split sizes are derived from the totals."""
    positives = col("positives")
    negatives = col("negatives")
    totals_df = examples_df.agg(*label_counts())

    def count_for_split(total: Column) -> Column:
        holdout_count = _holdout_size(total, holdout_percent)
        split = col("split_name")
        return (
            when(split == TEST, holdout_count)
            .when(split == TRAIN, total - holdout_count)
            .otherwise(total)
        )

    splits_df = totals_df.withColumn("split_name", explode(lit(["all", TRAIN, TEST])))
    return splits_df.withColumns(
        {
            "positives": count_for_split(positives),
            "negatives": count_for_split(negatives),
        }
    ).select(
        "split_name",
        (positives + negatives).alias("row_count"),
        positives,
        negatives,
        safe_divide(positives, positives + negatives).alias("positive_rate"),
        (negatives / greatest(positives, lit(1))).alias("positive_weight"),
    )
