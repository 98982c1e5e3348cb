"""Connected components of an edge list, each labelled with its smallest node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from shelfline.llm.support.frames import MaterialiseFn
from shelfline.llm.support.tasks import Columns, map_groups
from shelfline.operators.components import connected_components
from shelfline.operators.joins import join_null_safe

EDGES_PER_TASK = 1_000_000


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids in one task's edges, and the smallest id reachable from each via those edges.

    The resulting star graphs preserve connectivity with at most one edge per node, whatever the input edge count.
    """
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(node_ids))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return node_ids, node_ids[parent]


def find_connected_components(
    links: DataFrame, materialise: MaterialiseFn, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component` (the smallest reachable id) and the component size as `nodes`.

    `links` is an edge list with two bigint columns. The edges are hash-partitioned into partitions of bounded size,
    and each partition is reduced to star graphs. The stars are then contracted across the cluster.
    """
    links = materialise(links.toDF("one", "other").filter("one != other"))
    n_partitions = links.count() // edges_per_task + 1
    partitioned_edges = links.withColumn(
        "part", pmod(xxhash64("one", "other"), lit(n_partitions))
    )
    star_edges = map_groups(
        partitioned_edges, ["part"], _contract_partition, "node bigint, root bigint"
    )
    labels = connected_components(star_edges).toDF("node", "label")
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("nodes")
    )
    return materialise(join_null_safe(labels, components, ["label"]).drop("label"))


def _contract_partition(links: pa.RecordBatch) -> Columns:
    nodes, roots = contract_to_stars(links["one"].to_numpy(), links["other"].to_numpy())
    return {"node": nodes, "root": roots}
