"""Distributed minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of its support: the fixed fraction of its vectors whose covariance
has the smallest determinant. Each concentration step (C-step) refits on the vectors closest to the current
estimate, which lowers the determinant. No task needs a whole group: each block of vectors aggregates its moments
into narrow distance bins, and the closest bins are summed, with a fractional weight for the last one.

The raw estimate also excludes many inliers, so sampling noise makes it too narrow for small groups. A final
reweighting step refits on all vectors within a distance threshold of the raw estimate.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from claimloom.llm.batches import to_struct_array
from claimloom.llm.frames import NARROW_ROW_BYTES, Lookup, Materializer

BLOCK_VECTORS = 8192
BINS_PER_DOUBLING = 8
# Two initializations: the first step computes distances from either the covariance of all vectors or the floors
# alone. A tight cluster of outliers can be masked under the former but not the latter.
FROM_COVARIANCE, FROM_FLOORS = STARTS = (0, 1)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    powers = (shape + n for n in range(int(3 * x) + 60))
    return math.fsum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 4.0 * dof + 200
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class RobustFitSettings:
    """Settings for an MCD fit. ``support`` is the fraction of each group used for the estimate.

    ``floors`` holds one standard deviation per feature, used to regularize every covariance so that a feature that
    is constant across most vectors doesn't make all the others outliers. Iteration stops when no group's log
    determinant decreases by more than ``tolerance``, or after ``max_steps``. If ``reweighted_share`` is set, the
    final estimate uses all vectors within the distance that covers that fraction of normally distributed data.
    """

    floors: tuple[float, ...]
    support: float = 0.75
    tolerance: float = 0.05
    max_steps: int = 20
    reweighted_share: float | None = None

    def __post_init__(self):
        if not (
            0.5 <= self.support < 1 and min(self.floors) > 0 and self.max_steps > 0
        ):
            raise ValueError(
                "the support must be from a half to below 1, and floors and steps must be positive"
            )
        if (
            self.reweighted_share is not None
            and not self.support <= self.reweighted_share < 1
        ):
            raise ValueError("the reweighted share must be from the support to below 1")

    @property
    def _upper(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(len(self.floors) + 1)

    def moments(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's moment terms: 1, its coordinates, and their pairwise products."""
        augmented = np.column_stack([np.ones(len(vectors)), vectors])
        return augmented[:, self._upper[0]] * augmented[:, self._upper[1]]

    def shape(
        self, moments: np.ndarray, consistency_factor: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Compute the mean, whitening matrix and covariance log determinant from summed moments."""
        moment_matrix = np.zeros((len(self.floors) + 1,) * 2)
        moment_matrix[self._upper] = moment_matrix.T[self._upper] = moments / moments[0]
        mean = moment_matrix[0, 1:]
        cholesky = np.linalg.cholesky(
            consistency_factor * (moment_matrix[1:, 1:] - np.outer(mean, mean))
            + np.diag(self.floors) ** 2
        )
        return mean, np.linalg.inv(cholesky), 2 * np.log(cholesky.diagonal()).sum()

    def summed_moments(self, weight: str) -> Column:
        return expr(
            f"array({', '.join(f'sum({weight} * moments[{n}])' for n in range(len(self._upper[0])))})"
        )


def _binned_moments(
    blocks: DataFrame, settings: RobustFitSettings, step: int
) -> DataFrame:
    """Sum each block's moments by initialization and distance bin. Step 0 has no estimate yet and uses one bin."""

    def aggregate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, block, states in zip(
                batch["group"].to_pylist(),
                batch["vectors"],
                batch["states"],
                strict=True,
            ):
                vectors = (
                    block.values.flatten().to_numpy().reshape(-1, len(settings.floors))
                )
                moments = settings.moments(vectors)
                moments_by_start = {
                    s["start"]: s["moments"] for s in states.as_py() or []
                }
                for start in STARTS:
                    bins = np.zeros(len(vectors), np.int64)
                    log_determinant = math.inf
                    if step:
                        mean, whitening, log_determinant = settings.shape(
                            np.array(moments_by_start[start])
                        )
                        if (step, start) == (1, FROM_FLOORS):
                            whitening = np.diag(1 / np.array(settings.floors))
                        squared_distances = (((vectors - mean) @ whitening.T) ** 2).sum(
                            axis=1
                        )
                        bins = np.floor(
                            BINS_PER_DOUBLING * np.log2(squared_distances + 0.1)
                        ).astype(np.int64)
                    order = np.argsort(bins)
                    unique_bins, bin_offsets = np.unique(bins[order], return_index=True)
                    constants = {
                        "group": group,
                        "start": start,
                        "log_determinant": log_determinant,
                    }
                    columns = {
                        name: np.full(len(unique_bins), value)
                        for name, value in constants.items()
                    }
                    sums = _to_list_array(np.add.reduceat(moments[order], bin_offsets))
                    yield pa.record_batch(
                        {**columns, "bin": unique_bins, "moments": sums}
                    )

    schema = "group long, start long, log_determinant double, bin long, moments array<double>"
    return blocks.mapInArrow(aggregate_blocks, schema)


def _concentration_step(
    binned_moments: DataFrame, settings: RobustFitSettings
) -> DataFrame:
    """Return the new support's ``moments`` and the log determinant ``before`` this step, per group and initialization."""
    bins = binned_moments.groupBy("group", "start", "bin").agg(
        settings.summed_moments("1").alias("moments"),
        F.max("log_determinant").alias("before"),
    )
    window = Window.partitionBy("group", "start")
    count = col("moments")[0]
    remaining_support = (
        settings.support * F.sum(count).over(window)
        - F.sum(count).over(window.orderBy("bin"))
        + count
    )
    weighted_bins = bins.withColumn(
        "weight", least(remaining_support / count, lit(1.0))
    ).filter(col("weight") > 0)
    moments = settings.summed_moments("weight").alias("moments")
    return weighted_bins.groupBy("group", "start").agg(
        moments, F.max("before").alias("before")
    )


def _with_scaled_estimates(
    states: DataFrame, settings: RobustFitSettings, fraction: float
) -> DataFrame:
    """Add the log determinant and the estimate, bias-corrected for using the closest ``fraction`` of normal data."""
    num_features = len(settings.floors)
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, num_features), num_features + 2
    )

    def compute_estimates(moments: pa.Array) -> pa.Array:
        rows = moments.flatten().to_numpy().reshape(len(moments), -1)
        means, whitening_matrices, _ = map(
            np.array,
            zip(
                *(settings.shape(row, consistency_factor) for row in rows), strict=True
            ),
        )
        return to_struct_array(
            log_determinant=[settings.shape(row)[2] for row in rows],
            center=_to_list_array(means),
            whitening=_to_list_array(whitening_matrices.reshape(len(rows), -1)),
        )

    return_type = "struct<log_determinant: double, center: array<double>, whitening: array<double>>"
    return states.withColumn(
        "shape", arrow_udf(compute_estimates, return_type)("moments")
    )


def _reweight_estimates(blocks: DataFrame, settings: RobustFitSettings) -> DataFrame:
    """Refit each group on its inliers, as determined by the raw ``center`` and ``whitening`` matrix."""
    num_features = len(settings.floors)
    threshold = chi_square_quantile(settings.reweighted_share, num_features)

    def sum_inlier_moments(
        vector_blocks: pa.Array, centers: pa.Array, whitening_matrices: pa.Array
    ) -> pa.Array:
        sums = []
        for block, center, whitening in zip(
            vector_blocks,
            centers.to_pylist(),
            whitening_matrices.to_pylist(),
            strict=True,
        ):
            vectors = block.values.flatten().to_numpy().reshape(-1, num_features)
            squared_distances = (
                (
                    (vectors - center)
                    @ np.reshape(whitening, (num_features, num_features)).T
                )
                ** 2
            ).sum(axis=1)
            sums.append(
                settings.moments(vectors[squared_distances <= threshold]).sum(axis=0)
            )
        return _to_list_array(np.array(sums))

    moments = arrow_udf(sum_inlier_moments, "array<double>")(
        "vectors", "center", "whitening"
    )
    group_moments = (
        blocks.withColumn("moments", moments)
        .groupBy("group")
        .agg(settings.summed_moments("1").alias("moments"))
    )
    return _with_scaled_estimates(
        group_moments, settings, settings.reweighted_share
    ).select("group", "shape.*")


def fit_robust(
    vectors: DataFrame, settings: RobustFitSettings, materialize: Materializer
) -> Lookup:
    """Estimate each ``group``'s ``center`` and ``whitening`` matrix from rows of ``vector`` and ``group_size``.

    ``group_size`` only determines how many blocks the group is split into, so it may be an overestimate.
    """
    salt = pmod(xxhash64("vector"), ceil(col("group_size") / BLOCK_VECTORS)).alias(
        "lane"
    )
    blocks = materialize(
        vectors.groupBy("group", salt).agg(collect_list("vector").alias("vectors"))
    )
    state_bytes = NARROW_ROW_BYTES + 8 * len(STARTS) * (len(settings.floors) + 1) ** 2
    blocks_with_states = blocks.withColumn(
        "states", lit(None).cast("array<struct<start: long, moments: array<double>>>")
    )
    for step in range(settings.max_steps + 1):
        states = materialize(
            _with_scaled_estimates(
                _concentration_step(
                    _binned_moments(blocks_with_states, settings, step), settings
                ),
                settings,
                settings.support,
            )
        )
        num_states, max_improvement = states.agg(
            F.count("*"), F.max(col("before") - col("shape.log_determinant"))
        ).first()
        size_bytes = num_states // len(STARTS) * state_bytes
        if not num_states or max_improvement <= settings.tolerance:
            break
        states_by_group = states.groupBy("group").agg(
            collect_list(struct("start", "moments")).alias("states")
        )
        blocks_with_states = Lookup(states_by_group, size_bytes).join_to(
            blocks, "group", spread_by=["lane"]
        )
    raw_estimates = Lookup(
        states.groupBy("group")
        .agg(F.min("shape").alias("best"))
        .select("group", "best.*"),
        size_bytes,
    )
    if settings.reweighted_share is None:
        return raw_estimates
    return Lookup(
        materialize(
            _reweight_estimates(
                raw_estimates.join_to(blocks, "group", spread_by=["lane"]), settings
            )
        ),
        size_bytes,
    )


def squared_mahalanobis_distance(num_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, using the row's ``center`` and ``whitening`` matrix."""

    def build_whitened_expr(row: int) -> str:
        return " + ".join(
            f"whitening[{row * num_features + n}] * (vector[{n}] - center[{n}])"
            for n in range(row + 1)
        )

    return expr(
        " + ".join(
            f"power({build_whitened_expr(row)}, 2)" for row in range(num_features)
        )
    )
