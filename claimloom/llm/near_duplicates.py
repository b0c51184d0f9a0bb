"""Cluster near-duplicate documents: generate candidates with MinHash, then verify them on full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Find candidates with a multi-index Hamming join on the signatures, and assign each a few bucket leaders.
3. Compare each candidate with its leaders, which connects a cluster of near-duplicates in linear time.
4. Compare followers of the same leader that are still unconnected, so that no link is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    row_number,
    struct,
)

from claimloom.llm.batches import lengths_to_offsets, map_texts, to_struct_array
from claimloom.llm.components import connected_components
from claimloom.llm.frames import Lookup, Materializer, unique_column_name
from claimloom.llm.hamming_join import (
    HammingIndex,
    assign_bucket_leaders,
    find_candidate_keys,
)
from claimloom.llm.link_checks import (
    LinkRule,
    find_follower_links,
    find_leader_links,
    find_unlinkable_ids,
)
from claimloom.llm.words import distinct, shingle_hashes, hash_words
from claimloom.session import stored, workspace

SKETCH_SCHEMA = "n_shingles: long, fingerprint: binary, signature: array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    The join finds all signature pairs within a maximum Hamming distance, chosen so that a pair exactly at
    ``min_percent`` is missed with probability ``miss_chance``. That probability drops sharply as similarity rises.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_chance: float = 1e-5
    symbols: int = 128
    symbol_bits: int = 16
    seed: int = 1

    def index(self) -> HammingIndex:
        return HammingIndex.for_similarity(
            self.min_percent / 100, self.miss_chance, self.symbols, self.symbol_bits
        )


def _compute_sketches(
    documents: DataFrame, settings: SimilaritySettings, with_sets: bool = False
) -> DataFrame:
    """Compute each text's shingle set size, 128-bit fingerprint and signature, plus the set itself if ``with_sets``."""
    index = settings.index()

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        shingles = shingle_hashes(
            hash_words(pc.ascii_lower(texts)), settings.shingle_words, short_as_one=True
        )
        shingle_sets = [
            distinct(shingles.of(text_idx).view(np.int64))
            for text_idx in range(len(texts))
        ]
        sizes = [len(shingle_set) for shingle_set in shingle_sets]
        signatures = index.signatures(shingles, settings.seed)
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=[
                xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
            ],
            signature=pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * index.chunks, signatures.ravel()
            ),
            **(
                {
                    "shingles": pa.ListArray.from_arrays(
                        lengths_to_offsets(sizes), np.concatenate(shingle_sets)
                    )
                }
                if with_sets
                else {}
            ),
        )

    return_type = (
        f"struct<{SKETCH_SCHEMA}, shingles: array<long>>"
        if with_sets
        else f"struct<{SKETCH_SCHEMA}>"
    )
    return documents.select(
        "doc_id", map_texts(sketch_batch, "text", return_type).alias("sketch")
    ).select("doc_id", "sketch.*")


def _compute_shingle_sets(
    texts: DataFrame,
    candidates: DataFrame,
    settings: SimilaritySettings,
    materialize: Materializer,
) -> DataFrame:
    """Compute the full shingle sets of ``candidates``. This requires a second scan of the texts."""
    candidate_texts = texts.join(
        Lookup.of(candidates.select("doc_id")).hinted(), "doc_id", "left_semi"
    )
    return materialize(_compute_sketches(candidate_texts, settings, with_sets=True))


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the most shingles per ``doc_id`` and add ``n_rows``, the row count for that ID."""
    largest = F.max(struct(*sketches.columns[1:])).alias("largest")
    return (
        sketches.groupBy("doc_id")
        .agg(largest, count("*").alias("n_rows"))
        .select("doc_id", "largest.*", "n_rows")
    )


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    has_duplicate_ids: bool,
    settings: SimilaritySettings,
    materialize: Materializer,
) -> Lookup:
    """Find the connected components of the distinct shingle sets represented in ``signatures``."""
    rule = LinkRule(settings.index(), settings.min_percent)
    candidates = materialize(find_candidate_keys(signatures, rule.index, materialize))
    shingle_sets = _compute_shingle_sets(texts, candidates, settings, materialize)
    if has_duplicate_ids:
        shingle_sets = materialize(_deduplicate_by_id(shingle_sets))
    linkable = shingle_sets.select("doc_id", "n_shingles").join(
        find_unlinkable_ids(shingle_sets, rule), "doc_id", "left_anti"
    )
    followers = materialize(
        assign_bucket_leaders(
            materialize(candidates.join(linkable, "doc_id")), materialize
        )
    )
    components = connected_components(
        materialize(find_leader_links(followers, shingle_sets, rule)), materialize
    )
    follower_links = materialize(
        find_follower_links(followers, shingle_sets, components, rule, materialize)
    )
    return (
        components
        if follower_links.isEmpty()
        else connected_components(components.rows.union(follower_links), materialize)
    )


def group_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each integer ``doc_id``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size forms a single
    shingle. Null or blank texts have no shingles and are never linked. ``component_id`` is the smallest ID in
    the document's connected component, and ``kept`` flags the document with that ID.

    Rows with the same ID are treated as one document, represented by the text with the most shingles; ``n_rows``
    counts them. Rows with a null ID are dropped. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    with workspace(documents.sparkSession) as materialize:
        sketches = materialize(_deduplicate_by_id(_compute_sketches(texts, settings)))
        by_fingerprint = sketches.filter(col("n_shingles") > 0).groupBy("fingerprint")
        signatures = materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
            )
        )
        has_duplicate_ids = not sketches.filter(col("n_rows") > 1).isEmpty()
        components = _find_components(
            texts, signatures, has_duplicate_ids, settings, materialize
        )

        component_id = coalesce("component_id", "doc_id").alias("component_id")
        fingerprint_components = components.join_to(
            signatures.drop("signature"), "doc_id", "left"
        ).select("fingerprint", component_id)
        # Duplicates share a fingerprint. Both join sides come from a shuffle, so Spark can split skewed partitions.
        grouped = sketches.join(
            fingerprint_components.hint("merge"), "fingerprint", "left"
        )
        is_representative = (component_id == col("doc_id")).alias("kept")
        return stored(
            grouped.select(
                "doc_id", "n_shingles", component_id, is_representative, "n_rows"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unmodified row per ``group_near_duplicates`` cluster, plus all rows with a null ID.

    The row with the smallest ID is kept. If several rows share that ID, the one with the longest text is kept.
    """
    groups = group_near_duplicates(documents, settings)
    is_duplicate_id = col("n_rows") > 1

    def filter_documents(condition: Column, how: str) -> DataFrame:
        ids = Lookup.of(groups.filter(condition).select("doc_id"))
        return documents.join(ids.hinted(), "doc_id", how).to(documents.schema)

    single_row_docs = filter_documents(~col("kept") | is_duplicate_id, "left_anti")
    if groups.filter(is_duplicate_id).isEmpty():
        return single_row_docs
    rank_col = unique_column_name(documents, "rank")
    longest_first = Window.partitionBy("doc_id").orderBy(length("text").desc(), "text")
    ranked = filter_documents(col("kept") & is_duplicate_id, "left_semi").withColumn(
        rank_col, row_number().over(longest_first)
    )
    return single_row_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))
