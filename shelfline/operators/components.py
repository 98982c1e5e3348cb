"""Distributed connected components for graphs too large for one machine.

Uses randomised contraction, from Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020). Each pass maps every node to the minimum of its neighbourhood under a new pseudo-random
ordering and keeps only the edges between different groups. This removes a constant fraction of the nodes per
pass, even on a long path graph. A node's neighbours are aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfline.operators.joins import join_null_safe
from shelfline.runtime.scratch import checkpoint

# Most inputs are star graphs centred on their smallest node, which ordering by node ID contracts in one pass.
_NATURAL_ORDER_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of an edge list (two bigint columns) to its `component`, identified by a member node."""
    edges = checkpoint(edges.toDF("one", "other").filter("one != other"))
    contractions = []
    while not contractions or not edges.isEmpty():
        node_mapping = checkpoint(
            _assign_to_first_neighbour(edges, earlier_passes=len(contractions))
        )
        contracted = relabel(
            relabel(edges, "one", node_mapping), "other", node_mapping
        ).filter("one != other")
        edges = checkpoint(
            contracted.selectExpr(
                "least(one, other) one", "greatest(one, other) other"
            ).distinct()
        )
        contractions.append(node_mapping)

    components = contractions.pop()
    for node_mapping in reversed(contractions):
        components = relabel(node_mapping, "component", components)
    return checkpoint(components) if contractions else components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node ID in `column` with its component ID. Unmatched nodes keep their own ID."""
    joined = join_null_safe(df, components.toDF(column, "_component"), [column], "left")
    return joined.withColumn(column, coalesce("_component", column)).drop("_component")


def _assign_to_first_neighbour(edges: DataFrame, earlier_passes: int) -> DataFrame:
    src_sort_key, dst_sort_key = col("one"), col("other")
    if earlier_passes >= _NATURAL_ORDER_PASSES:
        src_sort_key, dst_sort_key = (
            xxhash64(lit(earlier_passes), node) for node in (src_sort_key, dst_sort_key)
        )
    endpoints = edges.select(
        explode(array("one", "other")).alias("node"),
        when(src_sort_key <= dst_sort_key, col("one"))
        .otherwise(col("other"))
        .alias("first_end"),
        least(src_sort_key, dst_sort_key).alias("place"),
    )
    return endpoints.groupBy("node").agg(
        min_by("first_end", "place").alias("component")
    )
