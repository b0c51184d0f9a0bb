"""Tests for the train/test split, evaluation metrics and readmission model. All but one use small ensembles."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile

from claimloom import schemas
from claimloom.jobs.readmission_model import score_mart, train_model
from claimloom.ml import evaluation
from claimloom.ml import model as boosting
from claimloom.ml.features import FEATURES
from claimloom.ml.model import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    ReadmissionModel,
    compute_bin_edges,
    fit_model,
    prepare_training_rows,
)
from claimloom.ml.splits import split_by_label
from claimloom.ml.validation import cross_validate, forecast_latest_year, run_holdout
from claimloom.sources import files
from claimloom.sources.lake import Gold
from tests.compare import compute_roc_auc
from tests.samples import create_df, hash_patient_id, collect_sorted_rows

FAST_BOOSTING_SETTINGS = BoostingSettings(trees=6)
TRAINING_SET_SCHEMA = (
    f"{schemas.RISK_SCORES}, age int, sex_code string, readmitted_30d int"
)
KEY_COLUMNS = schemas.PATIENT_PAYMENT_YEAR


def generate_training_rows(num_rows: int) -> list[tuple]:
    """Generate three years of rows per patient. Readmission probability increases with disease weight only."""
    rng = Random(num_rows)

    def make_row(index: int) -> tuple:
        base_weight = Decimal(rng.choice([300, 450])) / 1000
        disease_weight = Decimal(rng.randrange(3000)) / 1000
        age = rng.choice([None, 0, 65, 72])
        label = int(rng.random() < float(disease_weight / 3) ** 3)
        return (
            hash_patient_id(str(index // 3)),
            2023 + index % 3,
            base_weight,
            disease_weight,
            base_weight + disease_weight,
            age,
            "F",
            label,
        )

    return [make_row(index) for index in range(num_rows)]


@pytest.fixture(scope="module", autouse=True)
def full_fit(spark) -> Iterator[Future]:
    """Fit a model with the default settings. This is slow but uses only one core, so it runs alongside other tests."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            run_holdout,
            create_df(spark, generate_training_rows(4200), TRAINING_SET_SCHEMA),
        )


@pytest.fixture(scope="module")
def examples(spark):
    return create_df(spark, generate_training_rows(3000), TRAINING_SET_SCHEMA)


@pytest.fixture(scope="module")
def run(examples):
    return run_holdout(examples, FAST_BOOSTING_SETTINGS)


@pytest.mark.parametrize("count", [0, 2, 13, 3000])
def test_stratified_split_holds_out_20_percent_of_each_label(spark, count):
    rows = generate_training_rows(count)
    split_counts = Counter(
        collect_sorted_rows(
            split_by_label(create_df(spark, rows, TRAINING_SET_SCHEMA)),
            "readmitted_30d",
            "split_name",
        )
    )
    assert split_counts.total() == count
    for label, total in Counter(row[-1] for row in rows).items():
        assert split_counts[label, "test"] == round(total / 5)


def test_split_depends_on_seed_but_not_row_order_or_year(examples):
    def get_holdout_keys(df, seed):
        return collect_sorted_rows(
            split_by_label(df, seed=seed).filter("split_name = 'test'"), *KEY_COLUMNS
        )

    holdout_keys = get_holdout_keys(examples, 42)
    assert (
        get_holdout_keys(examples.repartition(5), 42)
        == holdout_keys
        != get_holdout_keys(examples, 43)
    )
    assert all(
        160 < count < 240
        for count in Counter(year for _, year in holdout_keys).values()
    )


def test_roc_auc_matches_pairwise_concordance(spark):
    rng = Random(1)
    rows = [
        (rng.choice([0.0, 0.5, 1.0, rng.random()]), rng.randrange(2))
        for _ in range(300)
    ]
    pair_scores = [
        (score_a > score_b) + (score_a == score_b) / 2
        for score_a, label_a in rows
        for score_b, label_b in rows
        if (label_a, label_b) == (1, 0)
    ]
    predictions = create_df(spark, rows, "probability double, readmitted_30d int")
    assert evaluation.roc_auc(
        predictions, "probability"
    ).first().roc_auc == pytest.approx(sum(pair_scores) / len(pair_scores))
    assert (
        evaluation.roc_auc(predictions.filter("readmitted_30d = 1"), "probability")
        .first()
        .roc_auc
        is None
    )


def test_probability_equal_to_threshold_counts_as_positive(spark):
    predictions = create_df(
        spark,
        [(0.3, 0), (0.5, 1), (0.69, 0), (0.29, 1)],
        "probability double, readmitted_30d int",
    )
    assert collect_sorted_rows(evaluation.threshold_metrics(predictions)) == [
        (Decimal("0.3"), 2, 2, 1, 2, 1 / 3, 0.5, 0.4),
        (Decimal("0.5"), 2, 2, 1, 1, 0.5, 0.5, 0.5),
        (Decimal("0.7"), 2, 2, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert collect_sorted_rows(
        predictions.select(evaluation.outreach_level().alias("level"))
    ) == [(0,), (1,), (2,), (2,)]


def test_calibration_includes_empty_bins_and_assigns_probability_one_to_last_bin(spark):
    predictions = create_df(
        spark, [(0.0, 0), (0.75, 0), (1.0, 1)], "probability double, readmitted_30d int"
    )
    assert collect_sorted_rows(evaluation.calibration(predictions, bins=3)) == [
        (0, 3, 1, 1, 0, 0.0, 0.0),
        (1, 3, 1, 0, 0, None, None),
        (2, 3, 1, 2, 1, 0.875, 0.5),
    ]


def test_training_rows_are_aggregated_only_to_row_limit_and_preserve_total_count(spark):
    large_df = create_df(spark, generate_training_rows(30_000), TRAINING_SET_SCHEMA)
    bin_edges = compute_bin_edges(large_df, 8)
    assert (
        collect_sorted_rows(
            prepare_training_rows(large_df, bin_edges, 30_000, 30_000), "count"
        )
        == [(1,)] * 30_000
    )
    counts = [
        count
        for (count,) in collect_sorted_rows(
            prepare_training_rows(large_df, bin_edges, 30_000, 3000), "count"
        )
    ]
    assert sum(counts) == 30_000
    assert 2500 < len(counts) <= 3000 and max(counts) < 30


def test_training_caps_partition_count_without_dropping_rows(examples, monkeypatch):
    small_task_settings = BoostingSettings(rows_per_task=100)
    mock_classifier = Mock()
    original_factory = boosting._classifier
    monkeypatch.setattr(
        boosting,
        "_classifier",
        lambda settings: (
            mock_classifier
            if settings is small_task_settings
            else original_factory(settings)
        ),
    )
    fit_model(examples, small_task_settings)
    (training_df,) = mock_classifier.fit.call_args.args
    assert (training_df.rdd.getNumPartitions(), training_df.count()) == (8, 3000)


def test_hyperparameters_are_passed_to_classifier(run):
    trees = run.model.trees
    assert DEFAULT_SETTINGS == BoostingSettings(
        trees=300, depth=4, learning_rate=0.05, seed=42
    )
    assert (
        trees.getNumTrees,
        trees.getMaxDepth(),
        trees.getStepSize(),
        trees.getSeed(),
    ) == (6, 4, 0.05, 42)
    assert (trees.getSubsamplingRate(), trees.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )


def test_trees_treat_binned_features_as_ordinal(run):
    splits = [
        line for line in run.model.trees.toDebugString.splitlines() if "If (" in line
    ]
    assert splits and all("<=" in split for split in splits)


def test_holdout_auc_is_close_to_oracle_auc(run):
    oracle_auc = compute_roc_auc(
        collect_sorted_rows(run.holdout, "disease_weight", "readmitted_30d")
    )
    assert (
        compute_roc_auc(
            collect_sorted_rows(run.holdout, "probability", "readmitted_30d")
        )
        > oracle_auc - 0.03
        > 0.8
    )


def test_predict_deduplicates_feature_vectors_and_matches_per_row_scoring(
    examples, run
):
    duplicated_df = examples.union(examples).union(examples)
    trees_spy = Mock(wraps=run.model.trees)
    predictions = ReadmissionModel(run.model.cuts, trees_spy).predict(duplicated_df)
    per_row_predictions = run.model.trees.transform(
        boosting._assemble_features(
            boosting._with_tree_inputs(duplicated_df, run.model.cuts)
        )
    )
    expected = per_row_predictions.select(
        *KEY_COLUMNS,
        vector_to_array(per_row_predictions.probability)[1].alias("probability"),
    )
    assert collect_sorted_rows(
        predictions, *KEY_COLUMNS, "probability"
    ) == collect_sorted_rows(expected)
    assert (
        trees_spy.transform.call_args.args[0].count()
        == per_row_predictions.select("features").distinct().count()
        < 3000
    )


def test_class_weights_give_high_recall_at_50_percent_threshold(run):
    assert (
        evaluation.threshold_metrics(run.holdout, [Decimal("0.5")]).first().recall
        > 0.75
    )


def test_feature_importance_is_high_for_risk_scores_and_zero_for_constant_features(run):
    importances = run.model.importances()
    assert tuple(importances) == FEATURES
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["disease_weight"] + importances["raw_raf_score"] > 0.8
    assert importances["sex_code_f"] == importances["age_band_85_plus"] == 0


def test_training_from_gold_saves_equivalent_model_and_metrics(
    spark, examples, run, tmp_path
):
    gold = Gold(spark, str(tmp_path / "gold"))
    model_dir = str(tmp_path / "model")
    metrics_dir = str(tmp_path / "metrics")
    gold.store(
        "patient_risk_scores", examples.select(*KEY_COLUMNS, *schemas.SCORE_COLUMNS)
    )
    gold.store("patient_demographics", examples.select(*KEY_COLUMNS, "age", "sex_code"))
    gold.store(
        "readmission_labels",
        examples.selectExpr(
            KEY_COLUMNS[0], "payment_year AS claim_year", "readmitted_30d"
        ),
    )

    metrics = train_model(gold, model_dir, metrics_dir, FAST_BOOSTING_SETTINGS)
    assert files.read_json(spark, f"{metrics_dir}/v000001.json") == metrics
    assert (metrics["n_samples"], metrics["n_train"], metrics["n_test"]) == (
        3000,
        2400,
        600,
    )
    assert metrics["roc_auc"] == pytest.approx(
        compute_roc_auc(
            collect_sorted_rows(run.holdout, "probability", "readmitted_30d")
        )
    )
    assert [entry["threshold"] for entry in metrics["thresholds"]] == [0.3, 0.5, 0.7]
    loaded_predictions = score_mart(gold, model_dir)
    in_memory_predictions = run.model.predict(examples)
    assert collect_sorted_rows(
        loaded_predictions, *KEY_COLUMNS, "probability"
    ) == collect_sorted_rows(in_memory_predictions, *KEY_COLUMNS, "probability")


def test_load_uses_latest_complete_version(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        ReadmissionModel.load(spark, str(tmp_path))
    assert [
        model.save(spark, str(tmp_path)) for model in (run.model, ReadmissionModel())
    ] == ["v000001", "v000002"]
    (tmp_path / "v000003" / "trees").mkdir(parents=True)
    assert ReadmissionModel.load(spark, str(tmp_path)).trees is None


def test_cross_validation_groups_folds_by_patient(examples):
    fold_sizes = Counter(
        int(row[0][:8], 16) % 3 for row in generate_training_rows(3000)
    )
    folds = collect_sorted_rows(
        cross_validate(examples, 3, FAST_BOOSTING_SETTINGS),
        "fold",
        "n_train",
        "n_test",
        "roc_auc",
    )
    assert [fold[:3] for fold in folds] == [
        (fold, 3000 - fold_sizes[fold], fold_sizes[fold]) for fold in range(3)
    ]
    assert all(fold[3] > 0.8 for fold in folds)


def test_forecast_uses_prior_year_features_and_requires_training_history(examples):
    features = examples.drop("readmitted_30d")
    labels = examples.selectExpr(
        KEY_COLUMNS[0], "payment_year + 1 AS claim_year", "readmitted_30d"
    )
    forecast = forecast_latest_year(features, labels, FAST_BOOSTING_SETTINGS)
    expected = sorted(
        (row[0], 2025, row[4], row[-1])
        for row in generate_training_rows(3000)
        if row[1] == 2024
    )
    assert collect_sorted_rows(forecast.drop("probability")) == expected
    assert (
        compute_roc_auc(collect_sorted_rows(forecast, "probability", "readmitted_30d"))
        > 0.8
    )

    forecast_without_history = forecast_latest_year(
        features.filter("payment_year > 2023"), labels, FAST_BOOSTING_SETTINGS
    )
    assert collect_sorted_rows(forecast_without_history, "probability") == [
        (None,)
    ] * len(expected)


def test_auc_with_default_settings_is_close_to_risk_score_baseline(full_fit):
    default_run = full_fit.result()
    model_auc, baseline_auc = (
        compute_roc_auc(
            collect_sorted_rows(default_run.holdout, score_column, "readmitted_30d")
        )
        for score_column in ("probability", "raw_raf_score")
    )
    assert default_run.model.trees.getNumTrees == 300
    assert model_auc > baseline_auc - 0.03 > 0.8


def test_training_split_scan_prunes_unused_columns(run, capsys):
    run.training.select("readmitted_30d").explain()
    assert (
        "ReadSchema: struct<readmitted_30d:int,split_name:string>"
        in capsys.readouterr().out
    )


def test_bin_edges_use_frequency_weighted_percentiles_and_match_exact_quantiles(
    examples, monkeypatch
):
    quantile_levels = [step / 64 for step in range(1, 64)]
    quantiles = examples.agg(
        *(percentile(name, quantile_levels) for name in schemas.SCORE_COLUMNS)
    ).first()
    monkeypatch.setattr(boosting, "F", functions_spy := Mock(wraps=F))
    assert list(compute_bin_edges(examples, 64).values()) == [
        sorted(set(values)) for values in quantiles
    ]
    assert {len(call.args) for call in functions_spy.percentile.call_args_list} == {3}
