"""Test text statistics and robust estimates against reference implementations, and quality filters on synthetic text."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import robust_covariance
from claimloom.llm.quality import evaluate_quality
from claimloom.llm.robust_covariance import (
    RobustFitSettings,
    chi_square_quantile,
    fit_robust,
    squared_mahalanobis_distance,
)
from claimloom.llm.text_statistics import count_all
from claimloom.session import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.samples import create_df, without_broadcasts


def compute_expected_counts(text: str) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        ),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:], strict=False)),
        "n_lines": len(lines),
    }


def test_counts_match_reference_implementation():
    rng = Random(1)
    fragments = ["a ", "a ", "a\n", "A ", "é#\n", "\n", " \r\n", "a a a a a b "]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
    ]
    for text, counts in zip(
        texts * 2, count_all(pa.array(texts * 2)).to_pylist(), strict=True
    ):
        assert counts.items() >= compute_expected_counts(text).items(), text
    assert set(count_all(pa.array([""]))[0].as_py().values()) == {0}


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.975, 9))
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 19.023], abs=1e-3)


def test_robust_fit_matches_exact_concentration_steps_and_ignores_outlier_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(robust_covariance, "BLOCK_VECTORS", 500)
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 2400),
            rng.normal([6, -6], 0.1, (600, 2)),
        ]
    )
    rows = [
        (group, list(point + 100 * group), len(points))
        for group in (0, 1)
        for point in points
    ]
    vectors_df = create_df(
        spark, rows, "group long, vector array<double>, group_size long"
    )
    with without_broadcasts(spark):
        estimates_df = stored(
            fit_robust(
                vectors_df, RobustFitSettings((1e-3, 1e-3), tolerance=1e-3), stored
            ).rows
        )

    support = points[:2400]
    for _ in range(30):
        deviations = points - support.mean(axis=0)
        squared_distances = (
            deviations @ np.linalg.inv(np.cov(support.T)) * deviations
        ).sum(axis=1)
        support = points[np.argsort(squared_distances)[:2250]]
    for row in collect_sorted_by_id(estimates_df, "group"):
        assert np.array(row.center) - 100 * row.group == pytest.approx(
            support.mean(axis=0), abs=0.01
        )
        assert row.log_determinant == pytest.approx(
            np.linalg.slogdet(np.cov(support.T))[1], abs=0.01
        )
    assert (
        vectors_df.join(estimates_df, "group")
        .filter(squared_mahalanobis_distance(2) > 30)
        .count()
        == 1200
    )


def test_reweighting_recovers_inliers_and_improves_covariance_estimate(
    spark, monkeypatch
):
    monkeypatch.setattr(robust_covariance, "BLOCK_VECTORS", 300)
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(0, 1, (800, 2)), rng.normal(9, 1, (200, 2))])
    rows = [(0, list(point), len(points)) for point in points]
    vectors_df = create_df(
        spark, rows, "group long, vector array<double>, group_size long"
    )
    fit_settings = (
        RobustFitSettings((1e-3, 1e-3), reweighted_share=share)
        for share in (None, 0.975)
    )
    raw, reweighted = (
        fit_robust(vectors_df, settings, stored).rows.first()
        for settings in fit_settings
    )

    squared_distances = (
        ((points - raw.center) @ np.reshape(raw.whitening, (2, 2)).T) ** 2
    ).sum(axis=1)
    inliers = points[squared_distances <= chi_square_quantile(0.975, 2)]
    assert 780 < len(inliers) <= 800 and reweighted.center == pytest.approx(
        inliers.mean(axis=0)
    )
    raw_error, reweighted_error = (
        np.abs(row.whitening - np.eye(2).ravel()).max() for row in (raw, reweighted)
    )
    assert reweighted_error < raw_error / 2


def test_rejects_low_quality_documents_using_per_group_baselines(spark):
    rng = Random(2)

    def make_clean_text() -> str:
        return generate_text(rng, rng.randint(40, 400))

    def make_symbol_heavy_text() -> str:
        return make_clean_text().replace(" ", "## ")

    low_quality_texts = [
        make_symbol_heavy_text(),
        make_clean_text().upper(),
        " ".join(f"{word} " * 4 for word in words_of(make_clean_text())),
    ]
    groups = [
        (
            [make_clean_text() for _ in range(80)] + [generate_text(rng, 200_000)],
            "aa",
            "web",
            True,
        ),
        (low_quality_texts + [low_quality_texts[0]] * 100, "aa", "web", False),
        ([make_symbol_heavy_text() for _ in range(60)], "aa", None, True),
        *(
            ([make_clean_text() for _ in range(20)], None, source, True)
            for source in "xyz"
        ),
        ([make_symbol_heavy_text()], None, "x", False),
        ([make_symbol_heavy_text()], "rare", "web", True),
        (
            [*EDGE_CASE_TEXTS, "the same eight words come again and again " * 5],
            "aa",
            "web",
            False,
        ),
    ]
    cases = [
        (text, lang, source, should_keep)
        for texts, lang, source, should_keep in groups
        for text in texts
    ]
    documents_df = create_df(
        spark,
        [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)],
        "doc_id long, text string, lang string, source string",
    )
    with_duplicate_df = documents_df.union(
        documents_df.filter("doc_id = 0").selectExpr("NULL", "text", "lang", "source")
    )
    *evaluated_rows, null_id_row = collect_sorted_by_id(
        evaluate_quality(
            add_conflicting_columns(
                with_duplicate_df, "group", "vector", "kept", "n_words"
            )
        )
    )
    assert [row.kept for row in evaluated_rows] == [case[3] for case in cases]
    assert null_id_row[1:] == evaluated_rows[0][1:]
    unscored_rows = evaluated_rows[-len(EDGE_CASE_TEXTS) - 2 :]
    assert [(row.base_failed, row.distance) for row in unscored_rows] == [
        (False, None)
    ] + [(True, None)] * (len(EDGE_CASE_TEXTS) + 1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()
