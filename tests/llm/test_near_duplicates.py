"""Tests for near-duplicate detection, the Hamming join and connected components against brute-force results."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from claimloom.llm import link_checks
from claimloom.llm.components import connected_components
from claimloom.llm.hamming_join import (
    HammingIndex,
    assign_bucket_leaders,
    find_candidate_keys,
)
from claimloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from claimloom.session import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.samples import create_df, collect_sorted_rows, without_broadcasts


def shingles(text: str | None) -> set[tuple]:
    words = words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def compute_component_ids(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate texts covering the main deduplication cases.

    Includes exact duplicates, a cluster and a chain of near duplicates, texts that share a passage,
    and pairs on either side of the similarity threshold.
    """
    random = Random(1)

    def replace_random_words(words: list[str], count: int) -> list[str]:
        positions = random.sample(range(len(words)), count)
        return [
            f"new{random.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    base_doc, shared_passage, long_doc = (
        words_of(generate_text(random, size)) for size in (150, 60, 180_000)
    )
    chain = [words_of(generate_text(random, 120))]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    tokenized_docs = [
        *chain,
        *[base_doc] * 20,
        *(replace_random_words(base_doc, random.randint(1, 7)) for _ in range(80)),
        long_doc,
        long_doc[9:],
    ]
    tokenized_docs += [
        shared_passage + words_of(generate_text(random, random.randint(3, 40)))
        for _ in range(60)
    ]
    tokenized_docs += [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("a", 104), ("a", 79), ("b", 104), ("b", 78))
    ]
    texts = [*EDGE_CASE_TEXTS * 2, "ONE", "É", "é", *map(" ".join, tokenized_docs)]
    return random.sample(texts, len(texts))


def test_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(link_checks, "TILE_DOCUMENTS", 16)
    texts = generate_near_duplicate_texts()
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in enumerate(shingle_sets)
            if shingle_set
        ],
        2,
    )
    edges = [
        (a_id, b_id)
        for (a_id, a), (b_id, b) in pairs
        if 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    component_ids = compute_component_ids(list(range(len(texts))), edges)
    expected = [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
            1,
        )
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted_rows(group_near_duplicates(create_documents_df(spark, texts)))
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_ids_null_ids_and_conflicting_columns(
    spark,
):
    text = generate_text(Random(2), 100)
    rows = [
        (-5, text),
        (-5, text),
        (3, text + " more"),
        (7, "short"),
        (7, "not quite as short as that"),
        (8, None),
    ]
    documents_df = create_df(
        spark, [*rows, (9, None), (None, text)], "doc_id long, text string"
    )
    documents_df = add_conflicting_columns(
        documents_df.select("text", "doc_id"),
        "kept",
        "component_id",
        "rank",
        "sketch",
        "_lane",
    )
    with without_broadcasts(spark):
        deduplicated_df = drop_near_duplicates(documents_df)
        assert deduplicated_df.columns == documents_df.columns
        assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
            (None, text),
            (-5, text),
            rows[4],
            (8, None),
            (9, None),
        ]
        assert set(collect_sorted_rows(deduplicated_df, "kept", "rank", "_lane")) == {
            ("clash",) * 3
        }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "index",
    [HammingIndex(128, 16, 54), HammingIndex(16, 16, 7), HammingIndex(32, 8, 10)],
)
def test_hamming_join_finds_pairs_at_max_distance_regardless_of_mismatch_positions(
    spark, index
):
    """Each pair exceeds the error limit in as many chunks as possible, and a third document shares some of its keys."""
    random, signatures, mismatches_per_chunk = (
        np.random.default_rng(1),
        [],
        index.chunk_errors + 1,
    )
    for _ in range(100):
        triplet = np.tile(
            random.integers(0, 250, index.symbols, f"u{index.symbol_bits // 8}"), (3, 1)
        )
        positions_by_chunk = random.permuted(
            np.arange(index.symbols).reshape(index.chunks, -1), axis=1
        )
        triplet[
            1,
            random.permutation(positions_by_chunk)[:, :mismatches_per_chunk].ravel()[
                : index.max_distance
            ],
        ] += 1
        triplet[2, random.random(index.symbols) < 0.4] += 2
        signatures += triplet.view(np.int64).tolist()
    signatures_df = create_df(
        spark, enumerate(signatures), "doc_id long, signature array<long>"
    )
    leaders_by_doc = [{doc_id} for doc_id in range(len(signatures))]
    for row in assign_bucket_leaders(
        stored(find_candidate_keys(signatures_df, index, stored)), stored
    ).collect():
        leaders_by_doc[row.doc_id].add(row.leader)
    assert all(index.are_close(np.array(signatures[::3]), np.array(signatures[1::3])))
    assert all(
        left & right
        for left, right in zip(leaders_by_doc[::3], leaders_by_doc[1::3], strict=True)
    )


def test_default_index_allows_one_error_per_chunk():
    index = SimilaritySettings().index()
    assert (index.chunks, index.max_distance, index.chunk_errors, len(index.masks)) == (
        32,
        54,
        1,
        4,
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    random = Random(3)
    path = random.sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((n, n + 1) for n in range(200, 300)),
        (5000, 5000),
    ]
    edges += [(999, n) for n in range(900, 960)] * 2 + [
        tuple(random.sample(range(1000, 1200), 2)) for _ in range(150)
    ]
    component_ids = compute_component_ids(
        [node for edge in edges for node in edge], edges
    )
    result = connected_components(
        create_df(spark, edges, "host long, guest long"), stored
    )
    assert collect_sorted_rows(result.rows) == sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )
