"""Model validation on unseen data: holdout, patient-grouped cross-validation and out-of-time validation."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from claimloom.ml.evaluation import roc_auc
from claimloom.ml.model import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    ReadmissionModel,
    fit_model,
)
from claimloom.ml.splits import TEST, TRAIN, LabelCounts, patient_fold, split_by_label
from claimloom.operators.readmissions import LABEL, training_set
from claimloom.schemas import PATIENT
from claimloom.session import checkpointed, run_concurrently, stored


class HoldoutRun(NamedTuple):
    """A model, its training rows, and the holdout rows with their predicted probability."""

    model: ReadmissionModel
    training: DataFrame
    holdout: DataFrame


def run_holdout(
    examples: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    model: ReadmissionModel | None = None,
) -> HoldoutRun:
    """Split the examples, fit on the training split and score the holdout.

    Pass a ``model`` from an earlier run to skip fitting. The holdout is still unseen if the rows and seed are the same.
    """
    # Most passes over the split need only a few columns, so store it as a table to allow column pruning.
    split_df = stored(split_by_label(examples, seed=settings.seed))
    train_df, holdout_df = (
        split_df.filter(col("split_name") == name) for name in (TRAIN, TEST)
    )
    model = model or fit_model(train_df, settings)
    return HoldoutRun(model, train_df, model.predict(holdout_df))


def cross_validate(
    examples: DataFrame, num_folds: int, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run patient-grouped k-fold cross-validation and return one row per fold. Folds are fitted concurrently."""
    folds_df = checkpointed(examples.withColumn("fold", patient_fold(num_folds)))

    def evaluate_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(col("fold") != fold)
        test_df = folds_df.filter(col("fold") == fold)
        counts = LabelCounts.of(train_df)
        model = fit_model(train_df, settings) if counts.has_both else ReadmissionModel()
        return roc_auc(model.predict(test_df), "probability").select(
            lit(fold).alias("fold"),
            lit(counts.rows).cast("bigint").alias("n_train"),
            (col("positives") + col("negatives")).alias("n_test"),
            col("positives").alias("test_positives"),
            lit(counts.positive_weight).alias("positive_weight"),
            when(lit(counts.has_both), col("roc_auc")).alias("roc_auc"),
        )

    results = run_concurrently(
        examples.sparkSession,
        *(partial(evaluate_fold, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.union, results)


def forecast_latest_year(
    scored_df: DataFrame,
    labels_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the latest year's labels from prior-year features, training on all earlier pairs of years.

    Prior-year scores avoid target leakage, since a year's own score includes the diagnoses of its readmissions.
    Only years covered by the mart are targets. The probability is null unless the training data has both classes.
    """
    scored_df = checkpointed(scored_df)
    mart_years = scored_df.agg(collect_set("payment_year")).first()[0]
    next_labels_df = labels_df.filter(col("claim_year").isin(mart_years)).withColumn(
        "claim_year", col("claim_year") - 1
    )
    examples_df = checkpointed(training_set(scored_df, next_labels_df))
    is_latest = col("payment_year").eqNullSafe(
        examples_df.agg(F.max("payment_year")).first()[0]
    )
    train_df = examples_df.filter(~is_latest)
    test_df = examples_df.filter(is_latest)
    if LabelCounts.of(train_df).has_both:
        predictions_df = fit_model(train_df, settings).predict(test_df)
    else:
        predictions_df = test_df.withColumn("probability", lit(None).cast("double"))
    target_year = (col("payment_year") + 1).alias("target_year")
    return predictions_df.select(
        PATIENT,
        target_year,
        col("raw_raf_score").alias("prior_raf_score"),
        LABEL,
        "probability",
    )
