"""Tests for the containment search against a brute-force comparison of all documents and benchmark items."""

import re
from random import Random

import pytest

from claimloom.llm import decontamination
from claimloom.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_contamination,
)
from claimloom.session import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.samples import create_df, collect_sorted_rows, without_broadcasts

BENCHMARK_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


@pytest.fixture(scope="module")
def items() -> list[str | None]:
    random = Random(1)
    item_texts = [
        generate_text(random, size)
        for size in (5, 6, 9, 12, 13, 20, 21, 37, 60, 150, 700)
    ]
    return [*item_texts, item_texts[4], None, "", "too short"]


@pytest.fixture(scope="module")
def texts(items) -> list[str | None]:
    """Generate documents with full, uppercased, partial and fragmented benchmark items, some embedded in long text."""
    random = Random(2)
    doc_texts = [*EDGE_CASE_TEXTS, "too short"]
    for words in map(words_of, items[:11] * 6):
        prefix = words[: round(len(words) * random.uniform(0.4, 1.1))]
        fragments = [" ".join(prefix[n : n + 25]) for n in range(0, len(prefix), 25)]
        text = "".join(
            f"{generate_text(random, random.choice([0, 3, 300]))} {fragment} "
            for fragment in fragments
        )
        doc_texts.append(random.choice([text, text.upper(), f"“{text.strip()}”"]))
    return [
        *doc_texts,
        f"{generate_text(random, 200_000)} {items[0]}",
        *(generate_text(random, 400) for _ in range(30)),
    ]


@pytest.fixture(scope="module")
def expected(items, texts) -> list[tuple]:
    doc_shingles = list(map(shingles, texts))
    item_shingles = list(map(shingles, items))
    pairs = [
        (doc_id, item_id, len(item), len(item & doc))
        for doc_id, doc in enumerate(doc_shingles)
        for item_id, item in enumerate(item_shingles)
        if item
    ]
    return [(*pair, pair[3] / pair[2]) for pair in pairs if 2 * pair[3] >= pair[2]]


@pytest.mark.parametrize("max_index_bytes", [1 << 26, 24_000])
def test_single_and_multi_pass_search_match_brute_force(
    spark, items, texts, expected, max_index_bytes
):
    documents_df = create_documents_df(spark, texts)
    benchmark_df = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    settings = ContainmentSettings(max_index_bytes=max_index_bytes)
    assert (
        collect_sorted_rows(find_contamination(documents_df, benchmark_df, settings))
        == expected
    )
    assert (
        any(0.5 <= pair[-1] < 0.6 for pair in expected)
        and (len(texts) - 31, 0, 1, 1, 1.0) in expected
    )
    clean_ids = {
        row.doc_id
        for row in drop_contaminated(documents_df, benchmark_df, settings)
        .select("doc_id")
        .collect()
    }
    assert clean_ids == set(range(len(texts))) - {pair[0] for pair in expected}


def test_deduplicates_pairs_preserves_null_ids_and_handles_conflicting_columns(
    spark, items
):
    rows = [(None, items[5]), (1, items[5]), (1, items[5]), (2, "clean"), (2, "clean")]
    documents_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "item_id", "matches"
    )
    benchmark_df = add_conflicting_columns(
        create_df(
            spark, [("q", items[5]), ("q", items[5])], "item_id string, text string"
        ),
        "doc_id",
    )
    assert collect_sorted_rows(
        find_contamination(documents_df, benchmark_df), "doc_id", "item_id"
    ) == [(None, "q"), (1, "q")]
    assert collect_sorted_by_id(
        drop_contaminated(documents_df, benchmark_df)
    ) == collect_sorted_by_id(documents_df.filter("doc_id = 2"))


def test_multi_pass_search_preserves_clean_rows_without_materializing_text(
    spark, items, monkeypatch
):
    stored_columns = []
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: stored_columns.append(df.columns) or stored(df),
    )
    rows = [
        (None, items[3]),
        (1, items[4]),
        (1, items[5]),
        (1, "clean"),
        (2, None),
        (2, None),
        (None, ""),
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "digest"
    )
    benchmark_df = create_df(spark, enumerate(items[3:6]), BENCHMARK_SCHEMA)
    with without_broadcasts(spark):
        clean_df = drop_contaminated(
            documents_df, benchmark_df, ContainmentSettings(max_index_bytes=1)
        )
        assert [row[:2] for row in collect_sorted_by_id(clean_df)] == rows[3:]
    assert (
        clean_df.columns == documents_df.columns and stored_columns == [["digest_"]] * 2
    )


def test_empty_corpus_or_benchmark_returns_no_pairs(spark, items):
    documents_df = create_documents_df(spark, items)
    benchmark_df = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    assert find_contamination(documents_df.limit(0), benchmark_df).isEmpty()
    assert find_contamination(documents_df, benchmark_df.limit(0)).isEmpty()
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == len(items)


def test_smaller_items_and_lower_thresholds_need_more_hashes():
    default_settings = ContainmentSettings()
    low_threshold_settings = ContainmentSettings(min_containment=0.25)
    assert (
        default_settings.hashes_needed(32, 64)
        < default_settings.hashes_needed(17, 64)
        < low_threshold_settings.hashes_needed(17, 64)
    )
