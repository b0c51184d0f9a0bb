"""Verify candidate links on full shingle sets without materializing or shuffling a row per compared pair."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from claimloom.llm.batches import iter_sorted_groups
from claimloom.llm.frames import Lookup, Materializer
from claimloom.llm.hamming_join import HammingIndex
from claimloom.llm.words import isin_sorted, dictionary_encode_lists
from claimloom.session import shuffle_partitions

# Number of shingles a task holds in memory: for the build side (hosts) of a cell, and for each side of a tile.
CELL_SHINGLES = 4 << 20
TILE_SHINGLES = 1 << 20
TILE_DOCUMENTS = 1024
LINKS = "host long, guest long"


@dataclass(frozen=True)
class LinkRule:
    """Link criteria: signatures within the index's Hamming distance and Jaccard similarity >= ``min_percent``."""

    index: HammingIndex
    min_percent: int

    def is_met(
        self, intersection_size: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )


def _links_to_record_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.record_batch({"host": endpoints[:, 0], "guest": endpoints[:, 1]})


def _join_shingle_sets(rows: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    return rows.join(
        shingle_sets.select("doc_id", "signature", "shingles").hint("merge"), "doc_id"
    )


def find_unlinkable_ids(shingle_sets: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the IDs of documents with too many unshared shingles to reach the similarity threshold.

    This prunes, in linear time, documents that only share common boilerplate.
    """
    by_shingle = shingle_sets.select(
        "doc_id", "n_shingles", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_aggs = (F.max(name).alias(name) for name in ("doc_id", "n_shingles"))
    doc_frequencies = by_shingle.agg(count("*").alias("holders"), *doc_aggs)
    unshared_counts = (
        doc_frequencies.filter(col("holders") == 1)
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    return unshared_counts.filter(
        100 * col("count") > (100 - rule.min_percent) * col("n_shingles")
    ).select("doc_id")


def find_leader_links(
    followers: DataFrame, shingle_sets: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return the verified links between each ``doc_id`` and its ``leader``.

    Followers are hash-partitioned into cells. A task holds one cell's follower sets in memory (the build side,
    ``host``) and streams their leaders (the probe side, ``guest``). Each follower's set is therefore sent to only
    one cell, and comparisons for the leader of a large group are spread evenly across cells to avoid skew.
    """

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_cell, build_table = None, {}
        for batch in batches:
            links = []
            signatures = rule.index.matrix(batch["signature"])
            columns = (batch[name].to_pylist() for name in ("cell", "doc_id", "hosts"))
            for cell, doc_id, build_ids, shingle_list, signature in zip(
                *columns, batch["shingles"], signatures, strict=True
            ):
                shingles = np.array(shingle_list.values)
                if cell != current_cell:
                    current_cell, build_table = cell, {}
                if build_ids is None:
                    build_table[doc_id] = signature.copy(), shingles
                for build_id in build_ids or []:
                    build_signature, build_shingles = build_table[build_id]
                    is_close = rule.index.are_close(build_signature, signature)
                    if is_close and rule.is_met(
                        isin_sorted(build_shingles, shingles).sum(),
                        len(build_shingles) + len(shingles),
                    ):
                        links.append((build_id, doc_id))
            yield _links_to_record_batch(links)

    total_shingles = shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_cells = max(
        4 * shuffle_partitions(shingle_sets.sparkSession),
        math.ceil(total_shingles / CELL_SHINGLES),
    )
    bucketed = followers.withColumnRenamed("doc_id", "host").withColumn(
        "cell", pmod(xxhash64("host"), lit(n_cells))
    )
    exploded = bucketed.select(
        "cell", "host", posexplode(array("host", "leader")).alias("is_guest", "doc_id")
    )
    build_ids_col = when(col("is_guest") == 1, collect_set("host")).alias("hosts")
    with_shingles = _join_shingle_sets(
        exploded.groupBy("cell", "doc_id", "is_guest").agg(build_ids_col), shingle_sets
    )
    return (
        with_shingles.repartition("cell")
        .sortWithinPartitions("cell", "is_guest")
        .mapInArrow(verify_partition, LINKS)
    )


def _assign_tiles(followers: DataFrame, materialize: Materializer) -> DataFrame:
    """Tile each leader's comparisons: all followers (build side) against those outside the largest component."""
    weight = F.sum(
        greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    ).alias("weight")
    grids = (
        followers.groupBy("leader", "component")
        .agg(weight)
        .groupBy("leader")
        .agg(
            max_by("component", "weight").alias("main"),
            ceil(F.sum("weight")).alias("rows"),
            ceil(F.sum("weight") - F.max("weight")).alias("columns"),
        )
    )

    def explode_tile_indices(dimension: str, replicate: Column) -> Column:
        hashed_index = array(pmod(xxhash64("doc_id"), col(dimension)))
        return explode(
            when(replicate, sequence(lit(0), col(dimension) - 1)).otherwise(
                hashed_index
            )
        )

    is_probe = col("is_guest")
    return (
        followers.join(
            materialize(grids.filter(col("columns") > 0)).hint("merge"), "leader"
        )
        .withColumn("is_main", col("component") == col("main"))
        .withColumn(
            "is_guest", explode(array_distinct(array(lit(False), ~col("is_main"))))
        )
        .withColumn("row", explode_tile_indices("rows", is_probe))
        .withColumn("column", explode_tile_indices("columns", ~is_probe))
        .select(
            xxhash64("leader", "row", "column").alias("tile"),
            "doc_id",
            "component",
            "is_main",
            is_probe,
        )
    )


def _iter_spanning_links(
    tile: pa.RecordBatch, rule: LinkRule
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the links between a tile's two sides, skipping pairs that are already connected."""
    doc_ids, component_ids, is_main, is_probe = map(
        np.array, tile.select(["doc_id", "component", "is_main", "is_guest"])
    )
    signatures, (shingle_sets, dictionary) = rule.index.matrix(
        tile["signature"]
    ), dictionary_encode_lists(tile["shingles"])
    build_rows = np.flatnonzero(~is_probe)
    sizes = shingle_sets.lengths()
    in_probe_set = np.zeros(len(dictionary), bool)
    for probe_row in np.flatnonzero(is_probe):
        unconnected = build_rows[
            (component_ids[build_rows] != component_ids[probe_row])
            & (is_main[build_rows] | (doc_ids[build_rows] > doc_ids[probe_row]))
        ]
        candidates = unconnected[
            rule.index.are_close(signatures[unconnected], signatures[probe_row])
        ]
        if not len(candidates):
            continue
        candidate_sets = shingle_sets.take(candidates)
        in_probe_set[shingle_sets.of(probe_row)] = True
        intersection_sizes = np.add.reduceat(
            in_probe_set[candidate_sets.values], candidate_sets.bounds[:-1]
        )
        in_probe_set[shingle_sets.of(probe_row)] = False
        linked_rows = candidates[
            rule.is_met(intersection_sizes, sizes[candidates] + sizes[probe_row])
        ]
        linked_components, first_indices = np.unique(
            component_ids[linked_rows], return_index=True
        )
        component_ids[isin_sorted(component_ids, linked_components)] = component_ids[
            probe_row
        ]
        yield from (
            (build_id, doc_ids[probe_row])
            for build_id in doc_ids[linked_rows[first_indices]]
        )


def find_follower_links(
    followers: DataFrame,
    shingle_sets: DataFrame,
    components: Lookup,
    rule: LinkRule,
    materialize: Materializer,
) -> DataFrame:
    """Return the links needed to merge ``components`` that contain matching followers of the same leader.

    Comparisons are split into bounded-size tiles and distributed across all tasks. No candidate pair is dropped.
    """

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            if links := list(_iter_spanning_links(tile, rule)):
                yield _links_to_record_batch(links)

    component_id = coalesce("component_id", "doc_id")
    with_components = components.join_to(followers, "doc_id", "left").withColumn(
        "component", component_id
    )
    tiles = _join_shingle_sets(
        _assign_tiles(with_components, materialize), shingle_sets
    ).repartition(shuffle_partitions(shingle_sets.sparkSession), "tile")
    return tiles.sortWithinPartitions("tile").mapInArrow(verify_partition, LINKS)
