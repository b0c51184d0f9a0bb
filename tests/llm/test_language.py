"""Tests for language identification: gradient checks, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pytest

from claimloom.llm.byte_network import ByteNetwork, NetworkSettings
from claimloom.llm.language import (
    _sample_examples,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import create_df

FAST_NETWORK_SETTINGS = NetworkSettings(steps=120)


@pytest.fixture(scope="module")
def labelled(spark):
    """Create an imbalanced training set where the second language is rare and some rows are unusable."""
    random = Random(1)
    rows = [
        (generate_text(random, 60, language), language)
        for language in ["aa"] * 150 + ["bb"] * 10
    ]
    return create_df(
        spark,
        [*rows, *rows[:5], (None, "aa"), ("123", "cc"), ("no label", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, settings=FAST_NETWORK_SETTINGS)


def test_gradients_match_finite_differences():
    network = ByteNetwork(
        3,
        NetworkSettings(
            window_bytes=12, embedding_size=3, filter_widths=(1, 3), filters_per_width=3
        ),
    )
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    random = np.random.default_rng(0)
    windows = random.integers(0, 256, (5, 12), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        network.weights[name] += delta
        loss = -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
        network.weights[name] -= delta
        return loss

    for name, gradient in network.gradients(windows, labels).items():
        delta = (
            1e-6
            * random.standard_normal(gradient.shape)
            * (network.within_width if name == "filters" else 1)
        )
        assert (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_weights_outside_filter_width_remain_zero(model):
    assert not model.network.weights["filters"][~model.network.within_width].any()


def test_classifies_held_out_texts_including_rare_language(spark, model):
    random = Random(2)
    languages = random.choices(["aa", "bb"], k=200)
    held_out_df = create_documents_df(
        spark,
        [
            generate_text(random, random.randint(3, 200), language)
            for language in languages
        ],
        "wrong",
    )
    predictions = collect_sorted_by_id(identify_languages(held_out_df, model))
    assert model.languages == ("aa", "bb")
    assert (
        sum(
            row.lang_pred == language
            for row, language in zip(predictions, languages, strict=True)
        )
        >= 198
    )


def test_long_document_is_scored_on_its_full_text(spark, model):
    prefix = generate_text(Random(3), 40_000, "aa")
    body = generate_text(Random(4), 110_000, "bb")
    (row,) = identify_languages(
        create_documents_df(spark, [f"{prefix} {body}"]), model
    ).collect()
    assert row.lang_pred == "bb"
    assert row.score == pytest.approx(
        len(body.encode()) / len(row.text.encode()), abs=0.02
    )


def test_preserves_edge_case_and_duplicate_rows_and_marks_text_without_letters_undetermined(
    spark, model
):
    edge_case_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "score", "LANG_PRED", "prediction"
    )
    rows = collect_sorted_by_id(
        identify_languages(edge_case_df.union(edge_case_df), model)
    )
    assert rows[::2] == rows[1::2]
    assert [
        row.doc_id for row in rows[::2] if (row.lang_pred, row.score) == ("und", 0)
    ] == [0, 1, 2, 3, 6]
    assert all(
        0 <= row.score <= 1 and row["odd.name"] == row.Fields == "clash" for row in rows
    )
    assert collect_sorted_by_id(filter_by_language_score(edge_case_df, model)) == [
        row
        for row in collect_sorted_by_id(edge_case_df)
        if row.doc_id not in (0, 1, 2, 3, 6)
    ]


def test_high_score_threshold_filters_out_mixed_language_text(spark, model):
    aa_text = generate_text(Random(5), 500, "aa")
    bb_text = generate_text(Random(6), 300, "bb")
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            filter_by_language_score(
                create_documents_df(spark, [aa_text, aa_text + bb_text]), model, 0.8
            )
        )
    ] == [0]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert identify_languages(create_documents_df(spark, []), empty_model).isEmpty()
    assert identify_languages(
        create_documents_df(spark, ["words"]), empty_model
    ).first()[-2:] == ("und", 0)


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(labelled):
    examples = _sample_examples(labelled, 20, 4, FAST_NETWORK_SETTINGS)
    assert examples == _sample_examples(
        labelled.repartition(3), 20, 4, FAST_NETWORK_SETTINGS
    )
    assert [language for language, _ in examples] == ["aa", "bb"] * (20 // 3)
