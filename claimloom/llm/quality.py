"""Quality filtering by outlier detection on text statistics, per language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from claimloom.llm.frames import Lookup, Materializer
from claimloom.llm.robust_covariance import (
    RobustFitSettings,
    chi_square_quantile,
    fit_robust,
    squared_mahalanobis_distance,
)
from claimloom.llm.text_statistics import COUNT_FIELDS, text_statistics
from claimloom.session import stored, workspace

# Feature expressions and their standard deviation floors. Log-transformed lengths and arcsine-transformed
# proportions are closer to normally distributed than the raw values.
FEATURE_STD_FLOORS = {
    "ln(word_chars / n_words)": 0.04,
    "ln(n_words / n_lines)": 0.5,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_marks / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_digits / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_echoes / n_words))": 0.06,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, and settings for the outlier test applied to texts that pass them.

    ``false_alarm_chance`` is the false positive rate for normally distributed features. ``support`` is the fraction
    of a group initially assumed to be inliers, and ``reweighted_share`` is the fraction of normal data that the
    final estimate covers. Sources with fewer than ``min_group`` distinct texts in a language are pooled by language.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarm_chance: float = 1e-6
    support: float = 0.75
    reweighted_share: float | None = 0.975
    min_group: int = 50


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns, treating null as a distinct value."""
    return xxhash64(to_json(struct(*columns), {"ignoreNullFields": "false"}))


def _assign_reference_groups(
    vectors: DataFrame, min_group_size: int, materialize: Materializer
) -> Lookup:
    """Map each ``origin`` to its reference ``group`` and ``group_size``, omitting groups that are too small."""
    origin_counts = vectors.groupBy("language", "origin").count()
    group_key = when(col("count") >= min_group_size, col("origin")).otherwise(
        col("language")
    )
    assignments = materialize(
        origin_counts.select("origin", group_key.alias("group"), "count")
    )
    group_sizes = (
        assignments.groupBy("group")
        .agg(F.sum("count").alias("group_size"))
        .filter(col("group_size") >= min_group_size)
    )
    size_bytes = Lookup.of(assignments).size_bytes
    return Lookup(
        Lookup(group_sizes, size_bytes).join_to(assignments.drop("count"), "group"),
        size_bytes,
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. The remaining texts
    are used to fit a minimum covariance determinant estimate per ``lang`` and ``source``, and are kept unless
    their Mahalanobis ``distance`` exceeds the threshold. Feature vectors are deduplicated before fitting, so
    heavily duplicated texts can't dominate the estimate, and all copies get the same result.

    A null language or source is treated as a distinct value. Texts whose group is still too small after pooling
    have a null distance and are kept. Null and duplicate ids are passed through. Other columns are ignored, and
    empty input returns no rows.
    """
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    feature_vector = when(
        ~base_failed & (word_count > 0), array(*map(expr, FEATURE_STD_FLOORS))
    )
    group_keys = _null_safe_hash("lang").alias("language"), _null_safe_hash(
        "lang", "source"
    ).alias("origin")
    counts = documents.select(
        "doc_id", *group_keys, text_statistics("text").alias("counts")
    ).select("*", "counts.*")
    with workspace(documents.sparkSession) as materialize:
        features = materialize(
            counts.drop("counts").withColumns(
                {"base_failed": base_failed, "vector": feature_vector}
            )
        )
        vectors = materialize(
            features.select("language", "origin", "vector").dropna().distinct()
        )
        groups = _assign_reference_groups(vectors, rules.min_group, materialize)
        settings = RobustFitSettings(
            tuple(FEATURE_STD_FLOORS.values()),
            rules.support,
            reweighted_share=rules.reweighted_share,
        )
        estimates = fit_robust(groups.join_to(vectors, "origin"), settings, materialize)

        scored = estimates.join_to(
            groups.join_to(features, "origin", "left"), "group", "left"
        )
        scored = scored.withColumn(
            "distance",
            F.round(sqrt(squared_mahalanobis_distance(len(FEATURE_STD_FLOORS))), 4),
        )
        max_distance = (
            chi_square_quantile(1 - rules.false_alarm_chance, len(FEATURE_STD_FLOORS))
            ** 0.5
        )
        passes_quality = ~col("base_failed") & coalesce(
            col("distance") <= max_distance, lit(True)
        )
        return stored(
            scored.select(
                "doc_id",
                *COUNT_FIELDS,
                "base_failed",
                passes_quality.alias("kept"),
                "distance"
            )
        )
