"""Train the readmission model on Gold data and score the mart with a saved model."""

import logging
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from claimloom.functions.bands import MODEL_AGE_BANDS, MODEL_AGE_EDGES
from claimloom.ml.evaluation import outreach_level, roc_auc, threshold_metrics
from claimloom.ml.features import FEATURES
from claimloom.ml.model import DEFAULT_SETTINGS, BoostingSettings, ReadmissionModel
from claimloom.ml.splits import LabelCounts
from claimloom.ml.validation import HoldoutRun, run_holdout
from claimloom.operators.readmissions import training_set
from claimloom.schemas import PATIENT_PAYMENT_YEAR, SCORE_COLUMNS
from claimloom.session import checkpointed, workspace
from claimloom.sources import files
from claimloom.sources.lake import Gold

log = logging.getLogger(__name__)

HEADLINE_THRESHOLD = 0.5
_MEASURES = ("precision", "recall", "f1")


def _compute_metrics(run: HoldoutRun) -> dict[str, Any]:
    """Build the metrics report. Evaluation metrics are None unless both splits contain both classes."""
    holdout = checkpointed(run.holdout)
    train_counts = LabelCounts.of(run.training)
    test_counts = LabelCounts.of(holdout)
    n_samples = train_counts.rows + test_counts.rows
    has_both_classes = train_counts.has_both and test_counts.has_both
    metrics_by_threshold = {
        float(row.threshold): {
            name: row[name] if has_both_classes else None for name in _MEASURES
        }
        for row in threshold_metrics(holdout).collect()
    }
    return {
        "n_samples": n_samples,
        "n_train": train_counts.rows,
        "n_test": test_counts.rows,
        "positive_rate": (
            (train_counts.positives + test_counts.positives) / n_samples
            if n_samples
            else None
        ),
        "positive_weight": train_counts.positive_weight,
        "roc_auc": (
            roc_auc(holdout, "probability").first().roc_auc
            if has_both_classes
            else None
        ),
        **metrics_by_threshold[HEADLINE_THRESHOLD],
        "thresholds": [
            {"threshold": threshold, **metrics}
            for threshold, metrics in metrics_by_threshold.items()
        ],
        "features": list(FEATURES),
        "age_bins": list(MODEL_AGE_EDGES),
        "age_labels": list(MODEL_AGE_BANDS),
    }


def train_model(
    gold: Gold,
    model_folder: str,
    metrics_folder: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> dict[str, Any]:
    """Fit and evaluate a new version of the model, save it with its metrics, and return the metrics."""
    run = run_holdout(
        training_set(gold.scored_patients(), gold["readmission_labels"].read()),
        settings,
    )
    metrics = _compute_metrics(run) | {
        "settings": asdict(settings),
        "version": run.model.save(gold.spark, model_folder),
    }
    files.write_json_atomic(
        gold.spark, f"{metrics_folder}/{metrics['version']}.json", metrics
    )
    log.info(
        "Saved model %(version)s: ROC AUC %(roc_auc)s on %(n_test)d held-out patient-years",
        metrics,
    )
    return metrics


def score_mart(gold: Gold, model_folder: str) -> DataFrame:
    """Score every mart row with the latest model, then write and return the probabilities and outreach levels."""
    model = ReadmissionModel.load(gold.spark, model_folder)
    with workspace(gold.spark) as materialize:
        model_input = materialize(
            gold.scored_patients().select(
                *PATIENT_PAYMENT_YEAR, *SCORE_COLUMNS, "age", "sex_code"
            )
        )
        predictions = model.predict(model_input).select(
            *PATIENT_PAYMENT_YEAR, "raw_raf_score", "probability"
        )
        return gold.store(
            "readmission_predictions",
            predictions.withColumn("outreach_level", outreach_level()),
        )
