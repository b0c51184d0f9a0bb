"""Class-weighted gradient-boosted trees on Spark ML: fitting, scoring, saving and loading."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, percentile, pmod, when, xxhash64

from claimloom.ml.features import FEATURES, INDICATORS, with_indicators
from claimloom.ml.splits import SEED, LabelCounts
from claimloom.operators.joins import join_lookup
from claimloom.operators.readmissions import LABEL
from claimloom.schemas import PATIENT_PAYMENT_YEAR, SCORE_COLUMNS
from claimloom.session import checkpointed, stored
from claimloom.sources import files

log = logging.getLogger(__name__)

# Maps each score column to the lower edges of its bins.
BinEdges = dict[str, list[float]]

_SCORE_BINS = [f"{name}_bin" for name in SCORE_COLUMNS]
_TREE_INPUTS = [*_SCORE_BINS, *INDICATORS]


@dataclass(frozen=True)
class BoostingSettings:
    """Ensemble size and subsampling hyperparameters. Spark resamples the features at every node.

    Up to ``max_fitted_rows`` examples are fitted, and therefore subsampled, individually. Above that, identical
    examples are aggregated into roughly that many weighted rows; none are dropped. ``rows_per_task`` sets the
    partition count, capped at ``max_tasks`` because every level of every tree needs an all-to-all shuffle of
    counts. Spark seeds its sampling per partition, so both settings affect reproducibility.
    """

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 64
    seed: int = SEED
    max_fitted_rows: int = 1_000_000
    rows_per_task: int = 10_000
    max_tasks: int = 8


DEFAULT_SETTINGS = BoostingSettings()


def _with_tree_inputs(scored_df: DataFrame, cuts: BinEdges) -> DataFrame:
    edges = [[-math.inf, *cuts[name], math.inf] for name in SCORE_COLUMNS]
    binned_df = Bucketizer(
        splitsArray=edges, inputCols=SCORE_COLUMNS, outputCols=_SCORE_BINS
    ).transform(scored_df)
    # The cast drops the metadata that would make the trees treat the bins as unordered categories.
    return with_indicators(binned_df).withColumns(
        {name: col(name).cast("int") for name in _SCORE_BINS}
    )


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_TREE_INPUTS, outputCol="features").transform(rows)


@dataclass(frozen=True)
class ReadmissionModel:
    """Score bin edges and the fitted trees. Both are ``None`` if there were no training examples."""

    cuts: BinEdges | None = None
    trees: GBTClassificationModel | None = None

    def predict(self, scored_df: DataFrame) -> DataFrame:
        """Add the readmission ``probability``, on the scale where both classes have equal total weight.

        Inference runs once per distinct feature vector, and binning bounds the number of vectors.
        ``scored_df`` is read twice and should be materialized.
        """
        if self.trees is None:
            return scored_df.withColumn("probability", lit(0.5))
        features_df = _with_tree_inputs(scored_df, self.cuts)
        probability = vector_to_array(col("probability"))[1]
        predictions_df = self.trees.transform(
            _assemble_features(features_df.select(*_TREE_INPUTS).distinct())
        )
        lookup_df = stored(
            predictions_df.select(*_TREE_INPUTS, probability.alias("probability"))
        )
        return join_lookup(features_df, lookup_df, _TREE_INPUTS, "left").select(
            *scored_df.columns, "probability"
        )

    def importances(self) -> dict[str, float]:
        """Return normalized gain-based importances in feature order. All are 0 if the model has no splits."""
        values = (
            self.trees.featureImportances.toArray()
            if self.trees
            else [0] * len(FEATURES)
        )
        return {
            name: float(value) for name, value in zip(FEATURES, values, strict=True)
        }

    def save(self, spark: SparkSession, folder: str) -> str:
        """Save the model as the next version in ``folder`` and return that version. Earlier versions are kept."""
        version_numbers = [
            int(name[1:])
            for name in files.list_names(spark, folder)
            if name[1:].isdigit()
        ]
        version = f"v{max(version_numbers, default=0) + 1:06d}"
        if self.trees:
            self.trees.save(f"{folder}/{version}/trees")
        files.write_json_atomic(
            spark,
            f"{folder}/{version}/model.json",
            {"features": FEATURES, "cuts": self.cuts},
        )
        return version

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ReadmissionModel":
        """Load the latest fully saved version in ``folder``. Its features must match the current ``FEATURES``."""
        for version in reversed(files.list_names(spark, folder)):
            if files.exists(spark, f"{folder}/{version}/model.json"):
                manifest = files.read_json(spark, f"{folder}/{version}/model.json")
                if tuple(manifest["features"]) != FEATURES:
                    raise ValueError(
                        f"model {version} was fitted on other features: {manifest['features']}"
                    )
                trees = (
                    GBTClassificationModel.load(f"{folder}/{version}/trees")
                    if manifest["cuts"]
                    else None
                )
                return cls(manifest["cuts"], trees)
        raise FileNotFoundError(f"no saved model in {folder}")


def compute_bin_edges(examples_df: DataFrame, bins: int) -> BinEdges:
    """Compute each score's bin edges from exact quantiles, which unlike approximate ones don't depend on row order.

    The quantiles come from counts per distinct score, whose cardinality is bounded by the weight table.
    """
    quantile_levels = [step / bins for step in range(1, bins)]
    counts_df = examples_df.groupBy(*SCORE_COLUMNS).count()
    quantiles = counts_df.agg(
        *(percentile(name, quantile_levels, col("count")) for name in SCORE_COLUMNS)
    ).first()
    return {
        name: sorted(set(values))
        for name, values in zip(SCORE_COLUMNS, quantiles, strict=True)
    }


def prepare_training_rows(
    examples_df: DataFrame, cuts: BinEdges, num_examples: int, max_rows: int
) -> DataFrame:
    """Return the tree inputs and label, with a ``count`` of the examples that each row represents.

    Boosting scans its input once per level of every tree, so above ``max_rows``, examples with identical tree
    inputs and label are aggregated into hash buckets of roughly equal size. Each such group keeps at least one row.
    """
    group_cols = [*_TREE_INPUTS, LABEL]
    features_df = _with_tree_inputs(examples_df, cuts).select(
        *PATIENT_PAYMENT_YEAR, *group_cols
    )
    if num_examples <= max_rows:
        return features_df.withColumn("count", lit(1))
    groups_df = stored(features_df.groupBy(*group_cols).count())
    buckets_per_example = max(0, max_rows - groups_df.count()) / num_examples
    bucket_counts_df = groups_df.select(
        *group_cols, (floor(col("count") * buckets_per_example) + 1).alias("lots")
    )
    bucket = pmod(xxhash64(*PATIENT_PAYMENT_YEAR), col("lots")).alias("lot")
    return (
        join_lookup(
            features_df, bucket_counts_df, group_cols, spread_by=PATIENT_PAYMENT_YEAR
        )
        .groupBy(*group_cols, bucket)
        .count()
    )


def _classifier(settings: BoostingSettings) -> GBTClassifier:
    return GBTClassifier(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.bins,
        seed=settings.seed,
        checkpointInterval=4,
    )


def fit_model(
    examples_df: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
) -> ReadmissionModel:
    """Fit a model on ``examples_df``, which is read several times and should be materialized.

    The result is independent of row order, up to floating-point rounding.
    """
    class_counts = LabelCounts.of(examples_df)
    if not class_counts.rows:
        log.warning(
            "There are no training examples; the model will give every patient the same probability"
        )
        return ReadmissionModel()

    cuts = compute_bin_edges(examples_df, settings.bins)
    train_df = checkpointed(
        prepare_training_rows(
            examples_df, cuts, class_counts.rows, settings.max_fitted_rows
        )
    )
    num_partitions = min(
        math.ceil(train_df.count() / settings.rows_per_task), settings.max_tasks
    )
    partitioned_df = train_df.repartition(
        num_partitions, *train_df.columns
    ).sortWithinPartitions(*train_df.columns)
    class_weight = when(col(LABEL) == 1, class_counts.positive_weight or 1.0).otherwise(
        1.0
    )
    weighted_df = _assemble_features(partitioned_df).select(
        "features", LABEL, (col("count") * class_weight).alias("weight")
    )
    # Checkpoint to truncate the lineage, which would otherwise be serialized with each of boosting's many small jobs.
    return ReadmissionModel(cuts, _classifier(settings).fit(checkpointed(weighted_df)))
