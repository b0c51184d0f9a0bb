"""A multi-index Hamming join of b-bit MinHash signatures.

A signature is a sequence of b-bit symbols packed into 64-bit chunks. The Hamming distance between two
signatures is the number of symbols that differ. By the pigeonhole principle, if two signatures of m chunks
are within distance r, some chunk has at most r // m mismatches. Each chunk is therefore indexed once for
every way of masking that many symbols, which guarantees that any pair within the distance shares a key.

Buckets are never expanded into all pairs. Instead, each bucket is assigned a leader and the join outputs
(document, leader) edges. For any two documents within the distance, one leads the other or they share a leader.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    xxhash64,
)

from claimloom.llm.frames import Materializer
from claimloom.llm.words import Runs, min_hashes

CHUNK_BITS = 64


@dataclass(frozen=True)
class HammingIndex:
    """The signature layout and the Hamming distance within which all pairs are found."""

    symbols: int
    symbol_bits: int
    max_distance: int

    def __post_init__(self):
        if (
            self.symbol_bits not in (8, 16, 32)
            or self.symbols % self.chunk_symbols
            or not 0 < self.symbols < 256
        ):
            raise ValueError(
                "a signature has up to 255 symbols of 8, 16 or 32 bits, in whole chunks of 64 bits"
            )
        if not 0 <= self.max_distance < self.symbols:
            raise ValueError("the distance must be less than the number of symbols")

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        false_negative_rate: float,
        symbols: int,
        symbol_bits: int,
    ) -> "HammingIndex":
        """Build the index with the smallest distance that meets ``false_negative_rate`` at this Jaccard similarity."""
        pmf = [
            math.comb(symbols, n) * (1 - similarity) ** n * similarity ** (symbols - n)
            for n in range(symbols)
        ]
        return cls(
            symbols,
            symbol_bits,
            int(np.searchsorted(np.cumsum(pmf), 1 - false_negative_rate)),
        )

    @property
    def chunk_symbols(self) -> int:
        return CHUNK_BITS // self.symbol_bits

    @property
    def chunks(self) -> int:
        return self.symbols // self.chunk_symbols

    @property
    def chunk_errors(self) -> int:
        return self.max_distance // self.chunks

    @property
    def min_shared_keys(self) -> int:
        """The minimum number of keys shared by a pair within ``max_distance``.

        A pair shares one key for each mismatch it has below the number needed to make every chunk's keys differ.
        """
        return self.chunks * (self.chunk_errors + 1) - self.max_distance

    @property
    def masks(self) -> np.ndarray:
        """One bit mask for each combination of symbols in a chunk that are allowed to differ."""
        shift_sets = combinations(
            range(0, CHUNK_BITS, self.symbol_bits), self.chunk_errors
        )
        symbol_mask = (1 << self.symbol_bits) - 1
        return ~np.array(
            [sum(symbol_mask << shift for shift in shifts) for shifts in shift_sets],
            np.uint64,
        ).view(np.int64)

    def signatures(self, shingles: Runs, seed: int) -> np.ndarray:
        """Compute each text's signature as a row of chunks. Texts without shingles get all zeros."""
        has_shingles = shingles.lengths() > 0
        minhash_values = min_hashes(
            shingles.values, shingles.bounds[:-1][has_shingles], self.symbols, seed
        )
        symbols = np.zeros(
            (len(has_shingles), self.symbols), f"u{self.symbol_bits // 8}"
        )
        symbols[has_shingles] = (minhash_values ^ (minhash_values >> 16)).T
        return symbols.view(np.int64)

    def matrix(self, signatures: pa.ListArray) -> np.ndarray:
        """Convert an Arrow array of signatures to a matrix with one row of chunks per signature."""
        return signatures.flatten().to_numpy().reshape(-1, self.chunks)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether signatures are within ``max_distance``. Supports NumPy broadcasting."""
        dtype = f"u{self.symbol_bits // 8}"
        return (left.view(dtype) != right.view(dtype)).view(np.uint8).sum(
            -1, np.uint8
        ) <= self.max_distance

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one ``doc_id`` and ``key`` row per chunk and mask."""
        keys = (
            xxhash64("place", lit(mask), col("chunk").bitwiseAND(mask))
            for mask in self.masks.tolist()
        )
        chunks = signatures.select(
            "doc_id", posexplode("signature").alias("place", "chunk")
        )
        return chunks.select("doc_id", explode(array(*keys)).alias("key"))


def find_candidate_keys(
    signatures: DataFrame, index: HammingIndex, materialize: Materializer
) -> DataFrame:
    """Return the documents that may have a near-duplicate, with their blocking ``keys`` and ``centrality``.

    Uses prefix filtering: besides its rarest shared key, a close pair shares ``min_shared_keys - 1`` more frequent
    keys. Each document can therefore drop that many of its most frequent keys, which come from common passages.
    """
    keys = index.keys(signatures)
    key_counts = materialize(
        keys.groupBy("key").agg(count("*").alias("crowd")).filter(col("crowd") > 1)
    )
    keys_by_frequency = sort_array(collect_list(struct("crowd", "key")), asc=False)[
        "key"
    ]
    shared_keys_by_doc = keys.join(key_counts.hint("merge"), "key").groupBy("doc_id")
    ranked = shared_keys_by_doc.agg(
        keys_by_frequency.alias("keys"), F.sum("crowd").alias("crowds")
    )
    return ranked.filter(size("keys") >= index.min_shared_keys).select(
        "doc_id",
        F.slice("keys", index.min_shared_keys, size("keys")).alias("keys"),
        (shiftleft("crowds", 16) + pmod(xxhash64("doc_id"), lit(1 << 16))).alias(
            "centrality"
        ),
    )


def assign_bucket_leaders(
    candidates: DataFrame, materialize: Materializer
) -> DataFrame:
    """Replace each document's ``keys`` and ``centrality`` with one row per bucket ``leader`` other than itself.

    A bucket's leader is its most central member, which in a near-duplicate cluster is the one most similar to the
    rest. It leads most of the cluster's buckets, so a document has far fewer leaders than keys.
    """
    members = candidates.withColumn("key", explode("keys")).drop("keys")
    buckets = members.groupBy("key").agg(
        max_by("doc_id", "centrality").alias("leader"), count("*").alias("size")
    )
    with_leaders = members.join(
        materialize(buckets.filter(col("size") > 1)).hint("merge"), "key"
    )
    return (
        with_leaders.filter(col("doc_id") != col("leader"))
        .drop("key", "centrality", "size")
        .distinct()
    )
