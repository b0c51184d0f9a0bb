"""Exact evaluation metrics for a score or probability against the readmission label.

Metrics are not approximated by binning or sampling. Rows are first counted per distinct score,
and ranks come from running totals over those counts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    struct,
)

from claimloom.functions.measures import coalesce_zero, safe_divide
from claimloom.ml.splits import label_counts
from claimloom.operators.ordering import running_sum, with_running_aggregates
from claimloom.operators.readmissions import LABEL
from claimloom.session import checkpointed, create_small_df

# Minimum probabilities for broad, standard and intensive outreach.
OUTREACH_THRESHOLDS = (Decimal("0.3"), Decimal("0.5"), Decimal("0.7"))

_BLOCKS_PER_POINT = 100


def _precision_recall_f1(positives: Column) -> list[Column]:
    true_positives = col("true_positives")
    predicted_positives = col("true_positives") + col("false_positives")
    return [
        coalesce_zero(safe_divide(true_positives, predicted_positives)).alias(
            "precision"
        ),
        coalesce_zero(safe_divide(true_positives, positives)).alias("recall"),
        coalesce_zero(
            safe_divide(2 * true_positives, predicted_positives + positives)
        ).alias("f1"),
    ]


def _meets_threshold(threshold: Decimal) -> Column:
    return col("probability") >= float(threshold)


def outreach_level() -> Column:
    """Return the number of outreach thresholds that a row's probability meets."""
    return sum(
        (_meets_threshold(threshold).cast("int") for threshold in OUTREACH_THRESHOLDS),
        lit(0),
    )


def _merge_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge adjacent score ranges, adding a concordant pair for each positive and each negative in a lower range."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = col("positives").cast("double") * coalesce_zero(
        F.sum("negatives").over(preceding_window)
    )
    totals = (
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("positives", "negatives", "wins")
    )
    return (
        ranges_df.withColumn("wins", col("wins") + concordant_pairs)
        .groupBy(*group_cols)
        .agg(*totals)
    )


def roc_auc(df: DataFrame, score_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC per group: the fraction of positive-negative pairs in which the positive scores higher.

    Ties count as half, and the result is null unless both classes are present. Counts are aggregated from
    distinct scores into narrow blocks and then across blocks, so the pairs are never materialized.
    """
    half_pair_count = col("positives").cast("double") * col("negatives") / 2
    score_counts_df = df.groupBy(*group_cols, score_col).agg(*label_counts())
    blocked_df = score_counts_df.withColumns(
        {"wins": half_pair_count, "block": floor(col(score_col) * _BLOCKS_PER_POINT)}
    )
    totals_df = _merge_score_ranges(
        _merge_score_ranges(blocked_df, [*group_cols, "block"], score_col),
        group_cols,
        "block",
    )
    return totals_df.withColumn(
        "roc_auc", safe_divide("wins", 2 * half_pair_count)
    ).drop("wins")


def yearly_roc_auc(df: DataFrame, score_col: str) -> DataFrame:
    """Compute ``roc_auc`` per payment year, always including an ``all`` row across years."""
    exploded_df = df.withColumn(
        "year_label", explode(array(col("payment_year").cast("string"), lit("all")))
    )
    placeholder_df = create_small_df(
        df.sparkSession, [{"year_label": "all"}], "year_label string"
    )
    return roc_auc(
        exploded_df.unionByName(placeholder_df, allowMissingColumns=True),
        score_col,
        ["year_label"],
    )


def threshold_curve(df: DataFrame, score_col: str) -> DataFrame:
    """Compute classification metrics at each distinct score, predicting positive at or above that threshold."""
    score_counts_df = checkpointed(
        df.groupBy(col(score_col).alias("threshold")).agg(*label_counts())
    )
    cumulative_df = with_running_aggregates(
        score_counts_df.withColumn(
            "block", -floor(col("threshold") * _BLOCKS_PER_POINT)
        ),
        order=[desc("threshold")],
        hits=running_sum("positives"),
        misses=running_sum("negatives"),
    )
    counts_df = cumulative_df.withColumns(
        {
            "true_positives": col("hits_before") + col("positives"),
            "false_positives": col("misses_before") + col("negatives"),
        }
    )
    precision, recall, f1 = _precision_recall_f1(col("hits_overall"))
    false_positive_rate = coalesce_zero(
        safe_divide("false_positives", "misses_overall")
    ).alias("false_positive_rate")
    return counts_df.select(
        "threshold",
        "true_positives",
        "false_positives",
        precision,
        recall,
        false_positive_rate,
        f1,
    )


def threshold_metrics(
    predictions_df: DataFrame, thresholds: Sequence[Decimal] = OUTREACH_THRESHOLDS
) -> DataFrame:
    """Return one row of counts, precision, recall and F1 per threshold, predicting positive at or above it."""
    is_positive = col(LABEL) == 1
    scale = max(-threshold.as_tuple().exponent for threshold in thresholds)
    count_structs = [
        struct(
            lit(threshold).cast(f"decimal({scale + 1},{scale})").alias("threshold"),
            *label_counts(),
            count_if(_meets_threshold(threshold) & is_positive).alias("true_positives"),
            count_if(_meets_threshold(threshold) & ~is_positive).alias(
                "false_positives"
            ),
        )
        for threshold in thresholds
    ]
    counts_df = predictions_df.agg(array(*count_structs).alias("outcomes")).select(
        inline("outcomes")
    )
    return counts_df.select("*", *_precision_recall_f1(col("positives")))


def calibration(predictions_df: DataFrame, bins: int = 10) -> DataFrame:
    """Return the mean probability and observed rate for each of ``bins`` equal-width bins, including empty ones."""
    probability = col("probability")
    bin_index = least(floor(probability * bins), lit(bins - 1)).cast("int")
    bin_rows = [{"probability_bin": index} for index in range(bins)]
    all_bins_df = create_small_df(
        predictions_df.sparkSession, bin_rows, "probability_bin int"
    )
    binned_df = (
        predictions_df.select(bin_index.alias("probability_bin"), probability, LABEL)
        .unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("probability_bin")
        .agg(
            count(probability).alias("row_count"),
            count_if(col(LABEL) == 1).alias("positives"),
            avg(probability).alias("mean_probability"),
        )
    )
    global_window = Window.partitionBy()
    return binned_df.select(
        "probability_bin",
        F.sum("row_count").over(global_window).alias("holdout_rows"),
        F.sum("positives").over(global_window).alias("holdout_positives"),
        "row_count",
        "positives",
        "mean_probability",
        safe_divide("positives", "row_count").alias("observed_rate"),
    )
