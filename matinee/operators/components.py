"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges
in a roughly logarithmic number of iterations regardless of graph diameter and never increases the edge count.
It needs only ``min`` and ``max`` per node, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, when

from matinee.operators.lookup import LookupTable
from matinee.storage.scratch import iterate_until_converged, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)``, where the root is the smallest node in the node's component.

    ``edges`` must have two columns of the same sortable type. Roots have no row of their own.
    """
    src_col, dst_col = edges.columns
    oriented_df = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    return iterate_until_converged(
        oriented_df.filter("node != root").distinct(), _contract_edges
    )


def _contract_edges(links: DataFrame) -> DataFrame | None:
    """Apply one large-star and one small-star step, or return ``None`` if every component is already a star."""
    reversed_links = links.select(col("root").alias("node"), col("node").alias("root"))
    neighbour_bounds = LookupTable(
        links.union(reversed_links)
        .groupBy("node")
        .agg(F.min("root").alias("smallest"), F.max("root").alias("largest")),
        ["node"],
        unsettled=expr("count_if(smallest < node AND smallest != largest)"),
    )
    if not neighbour_bounds.metrics["unsettled"]:
        return None
    large_star_df = neighbour_bounds.join(reversed_links).select(
        col("root").alias("node"), least("node", "smallest").alias("root")
    )
    return _small_star(materialize(large_star_df))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = LookupTable(
        links.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        min_neighbours.join(links)
        .select(relinked_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )
