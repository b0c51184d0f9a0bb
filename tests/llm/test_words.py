"""Tests for the array utilities shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.batches import map_texts, iter_slices, iter_sorted_groups
from claimloom.llm.words import (
    InvertedIndex,
    normalize_texts,
    min_hashes,
    shingle_hashes,
    split_words,
    hash_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

texts_strategy = st.lists(
    st.text("ab é\n\t\x0b\x1c ", max_size=14), min_size=1, max_size=6
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(texts_strategy)
def test_splits_words_on_ascii_whitespace(texts):
    word_ids, vocabulary = split_words(pa.array(["cut off", *texts])[1:])
    assert [
        vocabulary.take(word_ids.of(n)).to_pylist() for n in range(len(texts))
    ] == list(map(words_of, texts))


@deterministic_settings
@given(texts_strategy, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, shingle_size):
    hashes = shingle_hashes(
        hash_words(pa.array(texts)), shingle_size, short_as_one=True
    )
    word_lists = [words for words in map(words_of, texts) if words]
    shingles = [
        tuple(words[n : n + shingle_size])
        for words in word_lists
        for n in range(max(1, len(words) - shingle_size + 1))
    ]
    pairs = set(zip(shingles, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(shingles)) == len(set(hashes.values.tolist()))


def test_normalization_preserves_character_offsets():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["“Quoted”—© ÉTÉ_x"]
    normalized = normalize_texts(pa.array(texts)).to_pylist()
    assert list(map(len, normalized)) == list(map(len, texts))
    assert normalized[-1].split() == ["quoted", "été", "x"]


def test_minhash_match_counts_are_binomial_with_jaccard_probability():
    rng, num_pairs = np.random.default_rng(1), 2000
    elements = rng.integers(0, 2**64, (num_pairs, 40), np.uint64)
    left, right = (
        min_hashes(subsets.ravel(), np.arange(num_pairs) * 35, 128, 1)
        for subsets in (elements[:, :35], elements[:, 5:])
    )
    match_counts = (left == right).sum(axis=0)
    assert abs(match_counts.mean() - 96) < 0.4
    assert abs(match_counts.var() - 24) < 2.5


def test_inverted_index_returns_all_entries_for_key():
    index = InvertedIndex(
        np.array([7, 2**63 + 7, 7], np.uint64), np.array([10, 11, 12])
    )
    query_indices, entries = index.find(
        np.array([1, 7, 2**63 + 7, 2**40 + 7], np.uint64)
    )
    assert list(zip(query_indices, entries, strict=True)) == [(1, 10), (1, 12), (2, 11)]


def test_slices_cover_all_texts_without_splitting_oversized_text():
    assert list(iter_slices(np.array([0, 0, 4, 30, 33, 36, 41]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_merges_groups_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 3])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[1], [2, 2, 2], [3, 3]]


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (CAST(X'61FF' AS STRING)), (NULL) AS rows(text)"
    )
    assert [
        row[0]
        for row in df.select(map_texts(lambda texts: texts, "text", "string")).collect()
    ] == ["a\ufffd", ""]
