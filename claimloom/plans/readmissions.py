"""Queries on observed 30-day readmissions and the training data derived from them."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.ml import evaluation, features, splits
from claimloom.operators import population, readmissions
from claimloom.plans.tables import open_tables
from claimloom.schemas import PATIENT_PAYMENT_YEAR


def readmission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dated stays, flagging those that begin 1 to 30 days after the patient's previous discharge."""
    return readmissions.flag_readmissions(open_tables(spark, data_dir).silver)


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission label for each patient-year with a dated stay."""
    return open_tables(spark, data_dir).labels


def provider_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmissions and their payments by the provider of the preceding stay."""
    return readmissions.provider_rates(open_tables(spark, data_dir).silver)


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each index admission and its consecutive readmissions into a chain, with its length and cost."""
    return readmissions.build_readmission_chains(open_tables(spark, data_dir).silver)


def readmission_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed readmission rates by payment year, risk tier, age band and sex."""
    return population.readmission_segments(open_tables(spark, data_dir).training_set)


def readmission_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores, age, sex and label for every scored patient-year with a stay."""
    return open_tables(spark, data_dir).training_set


def readmission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's eleven features from the training set."""
    return features.build_feature_table(open_tables(spark, data_dir).training_set)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Return a reproducible 80/20 split of the training set, stratified by label."""
    examples = open_tables(spark, data_dir).training_set.select(
        *PATIENT_PAYMENT_YEAR, readmissions.LABEL
    )
    return splits.split_by_label(examples, seed=seed)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts, positive rate and class weight for the training set and each split."""
    return splits.label_balance(open_tables(spark, data_dir).training_set)


def risk_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the risk score alone, as a baseline for the readmission model."""
    return evaluation.yearly_roc_auc(
        open_tables(spark, data_dir).training_set, "raw_raf_score"
    )


def risk_score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every risk score threshold, for matching outreach to capacity."""
    return evaluation.threshold_curve(
        open_tables(spark, data_dir).training_set, "raw_raf_score"
    )
