"""Queries that train and evaluate the readmission model.

Queries with a ``model`` parameter load the latest version saved in that directory, and train only if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.readmission_model import score_mart, train_model
from claimloom.ml import evaluation, validation
from claimloom.ml.model import DEFAULT_SETTINGS, BoostingSettings, ReadmissionModel
from claimloom.operators.readmissions import LABEL
from claimloom.plans.tables import open_tables, create_scratch_lake
from claimloom.schemas import PATIENT_PAYMENT_YEAR
from claimloom.session import run_concurrently, new_scratch_path, create_small_df
from claimloom.sources.lake import Gold

_HEADLINE_METRICS = (
    "n_samples bigint, n_train bigint, n_test bigint, positive_rate double, positive_weight double, "
    "roc_auc double, precision double, recall double, f1 double"
)


def _build_gold_model_inputs(spark: SparkSession, data_dir: str) -> Gold:
    """Create a scratch Gold layer with the three input tables for the model jobs."""
    tables = open_tables(spark, data_dir).sharing_stays()
    gold = create_scratch_lake(spark).gold
    mart = tables.mart
    demographics = tables.demographics
    labels = tables.labels
    run_concurrently(
        spark,
        lambda: gold.store("patient_risk_scores", mart),
        lambda: gold.store("patient_demographics", demographics),
        lambda: gold.store("readmission_labels", labels),
    )
    return gold


def _holdout_run(
    spark: SparkSession, data_dir: str, model: str | None, settings: BoostingSettings
) -> validation.HoldoutRun:
    saved_model = ReadmissionModel.load(spark, model) if model else None
    return validation.run_holdout(
        open_tables(spark, data_dir).training_set, settings, saved_model
    )


def readmission_model_train(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the Gold tables, save the model and its metrics, and return the headline metrics."""
    output_dir = new_scratch_path(spark, "readmission")
    metrics = train_model(
        _build_gold_model_inputs(spark, data_dir),
        f"{output_dir}/model",
        f"{output_dir}/metrics",
        settings,
    )
    return create_small_df(spark, [metrics], _HEADLINE_METRICS)


def readmission_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load or train the model and score every row of the mart for outreach."""
    gold = _build_gold_model_inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "readmission")
    if not model:
        model = f"{output_dir}/model"
        train_model(gold, model, f"{output_dir}/metrics", settings)
    return score_mart(gold, model)


def readmission_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return every row of the training set with its split and, for holdout rows, the predicted probability."""
    run = _holdout_run(spark, data_dir, model, settings)
    examples = run.holdout.unionByName(run.training, allowMissingColumns=True)
    return examples.select(*PATIENT_PAYMENT_YEAR, LABEL, "split_name", "probability")


def readmission_threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute holdout precision, recall and F1 at the three outreach thresholds."""
    return evaluation.threshold_metrics(
        _holdout_run(spark, data_dir, model, settings).holdout
    )


def readmission_calibration(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare holdout probabilities with observed rates. Class weighting biases the probabilities upward."""
    return evaluation.calibration(
        _holdout_run(spark, data_dir, model, settings).holdout
    )


def readmission_feature_importance(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each feature's importance as its share of the model's total split gain."""
    trained_model = (
        ReadmissionModel.load(spark, model)
        if model
        else _holdout_run(spark, data_dir, None, settings).model
    )
    rows = [
        {"feature_name": name, "feature_position": position, "importance": importance}
        for position, (name, importance) in enumerate(
            trained_model.importances().items(), start=1
        )
    ]
    return create_small_df(
        spark, rows, "feature_name string, feature_position int, importance double"
    )


def readmission_cross_validation(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run cross-validation grouped by patient and return the ROC AUC for each fold."""
    return validation.cross_validate(
        open_tables(spark, data_dir).training_set, folds, settings
    )


def readmission_next_year_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the latest year's readmissions from the prior year's data to avoid target leakage."""
    tables = open_tables(spark, data_dir).sharing_stays()
    return validation.forecast_latest_year(tables.scored, tables.labels, settings)
