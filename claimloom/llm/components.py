"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from claimloom.llm.frames import NARROW_ROW_BYTES, Lookup, Materializer


def connected_components(pairs: DataFrame, materialize: Materializer) -> Lookup:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``pairs`` has two id columns, in either order. Each iteration finds every node's minimum neighbour. The edge
    to that neighbour is redirected to the neighbour's own minimum (pointer jumping), and every other edge is
    moved to the minimum neighbours of its endpoints. The edge count never grows, path lengths halve, and each
    component converges to a star.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = edges.filter(col("node") != col("parent"))
    num_edges = num_changed = edges.count()
    while num_changed:
        min_neighbours = edges.groupBy("node").agg(F.min("parent"))
        size_bytes = num_edges * NARROW_ROW_BYTES
        joined = Lookup(min_neighbours.toDF("node", "near"), size_bytes).join_to(
            edges, "node"
        )
        joined = Lookup(min_neighbours.toDF("parent", "far"), size_bytes).join_to(
            joined, "parent", "left"
        )
        node_min = col("near")
        parent_min = coalesce("far", "parent")
        updated_edges = joined.select(
            when(node_min == col("parent"), col("node"))
            .otherwise(greatest(node_min, parent_min))
            .alias("node"),
            least(node_min, parent_min).alias("parent"),
            (node_min != parent_min).alias("moved"),
        ).filter(col("node") != col("parent"))
        deduped_edges = materialize(
            updated_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        num_edges, num_changed = deduped_edges.agg(
            count("*"), count_if("moved")
        ).first()
        edges = deduped_edges.drop("moved")
    return Lookup(edges.toDF("doc_id", "component_id"), num_edges * NARROW_ROW_BYTES)
