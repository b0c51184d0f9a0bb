"""Find short benchmark items inside long documents using MinHash containment search.

The Jaccard similarity of an item and a long document is near zero, even if the item is fully contained.
Items are therefore partitioned by size, and for each partition the documents are split into blocks of
twice its maximum item size. The containment threshold then gives a lower bound on the probability that
an item shares a MinHash value with one of a document's blocks, wherever its shingles occur. Each partition
uses as many hashes as its bound requires, and candidates are verified against the document's full shingle set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, sha2, size, unhex
from pyspark.sql.pandas.types import to_arrow_type

from claimloom.llm.batches import (
    lengths_to_offsets,
    count_flags_per_run,
    map_texts,
    offsets_to_parent_indices,
    to_valid_utf8,
)
from claimloom.llm.frames import NARROW_ROW_BYTES, Lookup, unique_column_name
from claimloom.llm.words import (
    InvertedIndex,
    Runs,
    normalize_texts,
    distinct,
    isin_sorted,
    min_hashes,
    shingle_hashes,
    hash_words,
)
from claimloom.session import stored

SMALLEST_PARTITION = 8
# Approximate size of one item's MinHash values in the index.
ITEM_BYTES = 2048
DIGEST_BYTES = 32


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for the containment search.

    A document matches an item if it contains at least ``min_containment`` of the item's distinct shingles.
    ``miss_chance`` bounds the false negative probability for a pair exactly at that threshold. If the items
    need more than ``max_index_bytes`` in total, the documents are scanned in multiple passes.
    """

    shingle_words: int = 5
    min_containment: float = 0.5
    miss_chance: float = 1e-6
    max_index_bytes: int = 64 << 20
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.min_containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("min_containment and miss_chance must lie between 0 and 1")

    def shingles(self, texts: pa.Array) -> Runs:
        return shingle_hashes(hash_words(normalize_texts(texts)), self.shingle_words)

    def hashes_needed(self, item_size: int, block_size: int) -> int:
        """Return the number of hashes needed to keep the false negative probability within ``miss_chance``.

        Each shared shingle is the minimum of both its block and the item with probability at least
        ``1 / (block_size + item_size)``.
        """
        collision_prob = math.ceil(self.min_containment * item_size) / (
            block_size + item_size
        )
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


class _SizePartition(NamedTuple):
    block_size: int
    hashes: int
    items: InvertedIndex


def _minhash_keys(signatures: np.ndarray) -> np.ndarray:
    """Build index keys by tagging each MinHash value with its permutation number."""
    return (
        signatures | (np.arange(len(signatures), dtype=np.uint64) << 32)[:, None]
    ).ravel()


class BenchmarkIndex:
    """The shingle sets of benchmark items, with an inverted MinHash index for each size partition."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, settings: ContainmentSettings
    ):
        shingles = settings.shingles(texts)
        shingle_sets = [distinct(shingles.of(i)) for i in range(len(texts))]
        sizes = np.array(
            [len(item_shingles) for item_shingles in shingle_sets], np.int64
        )
        self.search = settings
        self.item_ids = item_ids
        self.partitions = []
        self.sets = Runs(
            np.concatenate([np.empty(0, np.uint64), *shingle_sets]),
            lengths_to_offsets(sizes),
        )
        max_sizes = 1 << np.ceil(np.log2(np.maximum(sizes, SMALLEST_PARTITION))).astype(
            int
        )
        for max_size in distinct(max_sizes[sizes > 0]):
            items = np.flatnonzero((max_sizes == max_size) & (sizes > 0))
            num_hashes = settings.hashes_needed(sizes[items].min(), 2 * max_size)
            item_shingles = self.sets.take(items)
            keys = _minhash_keys(
                min_hashes(
                    item_shingles.values,
                    item_shingles.bounds[:-1],
                    num_hashes,
                    settings.seed,
                )
            )
            self.partitions.append(
                _SizePartition(
                    2 * max_size,
                    num_hashes,
                    InvertedIndex(keys, np.tile(items, num_hashes)),
                )
            )

    def _hits(self, shingles: Runs) -> Iterator[Runs]:
        """For each size partition, yield the block MinHash keys found in its index, grouped by text.

        Signatures of larger blocks are computed by merging those of smaller blocks.
        """
        signatures, prev_starts = None, None
        for block_size, num_hashes, index in self.partitions:
            block_offsets = lengths_to_offsets(-(-shingles.lengths() // block_size))
            text_idx = offsets_to_parent_indices(block_offsets)
            starts = shingles.bounds[text_idx] + block_size * (
                np.arange(len(text_idx)) - block_offsets[text_idx]
            )
            if signatures is None:
                max_num_hashes = max(partition.hashes for partition in self.partitions)
                signatures = min_hashes(
                    shingles.values, starts, max_num_hashes, self.search.seed
                )
            else:
                signatures = np.minimum.reduceat(
                    signatures, np.searchsorted(prev_starts, starts), axis=1
                )
            prev_starts = starts
            keys = _minhash_keys(signatures[:num_hashes])
            hit_positions = index.places_of_known(keys)
            yield Runs.grouped(
                keys[hit_positions],
                text_idx[hit_positions % len(starts)],
                len(block_offsets) - 1,
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the items contained in each text, with their total and shared shingle counts."""
        shingles = self.search.shingles(texts)
        results = [[] for _ in range(len(texts))]
        hits = list(self._hits(shingles)) if len(shingles.values) else []
        for text_idx in np.flatnonzero(sum(keys.lengths() for keys in hits)):
            postings = [
                p.items.find(distinct(keys.of(text_idx)))[1]
                for p, keys in zip(self.partitions, hits, strict=True)
            ]
            candidates = distinct(np.concatenate(postings))
            item_shingles = self.sets.take(candidates)
            overlaps = count_flags_per_run(
                isin_sorted(item_shingles.values, np.sort(shingles.of(text_idx))),
                item_shingles.bounds,
            )
            sizes = item_shingles.lengths()
            matched = np.flatnonzero(overlaps / sizes >= self.search.min_containment)
            results[text_idx] = [
                (self.item_ids[candidates[i]].as_py(), sizes[i], overlaps[i])
                for i in matched
            ]
        fields = {
            "item_id": self.item_ids.type,
            "item_shingles": pa.int64(),
            "shared_shingles": pa.int64(),
        }
        return pa.array(results, pa.list_(pa.struct(fields)))


def _iter_block_matches(
    benchmark: DataFrame, settings: ContainmentSettings
) -> Iterator[Column]:
    """Yield a column of matches in ``text`` for each size-limited block of items. Always yields at least one."""
    id_type = benchmark.select("item_id").schema[0].dataType
    return_type = f"array<struct<item_id: {id_type.simpleString()}, item_shingles: long, shared_shingles: long>>"

    def build_matches_column(block: list) -> Column:
        ids = pa.array([item[0] for item in block], to_arrow_type(id_type))
        index = BenchmarkIndex(
            ids, pa.array([item[1] for item in block], pa.string()), settings
        )
        return map_texts(index.matches, "text", return_type)

    block, block_bytes = [], 0
    for item in benchmark.select("item_id", to_valid_utf8("text")).toLocalIterator():
        item_bytes = ITEM_BYTES + 4 * len(item[1])
        if block and block_bytes + item_bytes > settings.max_index_bytes:
            yield build_matches_column(block)
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += item_bytes
    yield build_matches_column(block)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` found anywhere in its ``text``, with the exact containment.

    Matching ignores case and punctuation. Texts and items that are null or shorter than a shingle never match,
    and empty input on either side produces no rows. Null ids are preserved, duplicate rows are reported once,
    and items with identical text are reported separately. Other columns are ignored. No text is shuffled.
    """
    pass_results = []
    for matches in _iter_block_matches(benchmark, settings):
        # Materialize the previous pass to release its index before the next one is used.
        pass_results[-1:] = map(stored, pass_results[-1:])
        pass_results.append(
            documents.select("doc_id", matches.alias("matches")).select(
                "doc_id", inline("matches")
            )
        )
    pairs = reduce(DataFrame.union, pass_results).distinct()
    return pairs.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop rows whose ``text`` matches an item as in ``find_contamination``, leaving the rest unchanged.

    The last pass is a filter, so a single-pass benchmark needs no shuffle. Earlier passes materialize only the
    digests of contaminated texts, never a copy of the corpus.
    """
    digest_col = unique_column_name(documents, "digest")
    passes = _iter_block_matches(benchmark, settings)
    pass_results = []
    digest = unhex(sha2(to_valid_utf8("text"), 8 * DIGEST_BYTES))
    matches = next(passes)
    for next_matches in passes:
        pass_results.append(
            stored(
                documents.where(size(matches) > 0)
                .select(digest.alias(digest_col))
                .distinct()
            )
        )
        matches = next_matches
    if pass_results:
        contaminated = Lookup.of(
            reduce(DataFrame.union, pass_results), NARROW_ROW_BYTES + DIGEST_BYTES
        )
        documents = contaminated.join_to(
            documents.withColumn(digest_col, digest),
            digest_col,
            "left_anti",
            ["doc_id"],
        ).drop(digest_col)
    return documents.where(size(matches) == 0)
