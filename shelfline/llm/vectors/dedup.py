"""Semantic deduplication, based on Abbas et al., "SemDeDup" (2023).

Each vector is assigned to its nearest few cells and compared with the other vectors in them by matrix
multiplication. A pair is counted only in the lowest-numbered cell it shares. Large cells are split into blocks,
and each pair of blocks (a tile) is processed independently.

Large groups of duplicates skip pairwise comparison: all vectors in a centroid's core are guaranteed to meet the
threshold with one another, so a large core is counted and compared only with the vectors outside it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfline.llm.support.frames import (
    MaterialiseFn,
    join_lookup_table,
    stored,
    temporary_tables,
    anti_join,
)
from shelfline.llm.support.links import contract_to_stars, find_connected_components
from shelfline.llm.support.tasks import Columns, map_groups
from shelfline.llm.vectors.cells import (
    assign_cells,
    fit_cell_index,
    normalize_embeddings,
)
from shelfline.operators.components import relabel
from shelfline.operators.joins import join_null_safe

MAX_BLOCK_ROWS = 2048


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return each `vec_id` with its `n_links`, `component_id` (smallest id in its connected component) and `kept` flag.

    Two vectors are linked if they share a cell and their double-precision cosine similarity is at least
    `threshold`. The index is tuned to find about `recall` of the pairs exactly at the threshold; recall is higher
    for more similar pairs. A vector that is null, empty or zero, or has a null or non-finite element or a null id,
    has no links. Only vectors of equal dimension are compared, and those outside the most common dimension are
    compared exhaustively. Rows are deduplicated by id, keeping the greatest valid vector. Other columns are
    ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    valid_embedding = when(
        col("vec_id").isNotNull() & _is_valid_embedding(col("embedding")),
        col("embedding"),
    )
    with temporary_tables() as materialise:
        by_id = embeddings.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        vectors = materialise(by_id.agg(F.max(valid_embedding).alias("embedding")))
        links = materialise(
            _find_similarity_links(
                vectors.filter("embedding IS NOT NULL"),
                threshold,
                recall,
                max_block_rows,
                materialise,
            )
        )
        degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        with_degrees = join_null_safe(
            vectors.select("vec_id"), degrees, ["vec_id"], "left"
        ).fillna(0, ["n_links"])
        components = find_connected_components(
            links.select("vec_id", "root"), materialise
        ).drop("nodes")
        with_components = relabel(
            with_degrees.withColumn("component_id", col("vec_id")),
            "component_id",
            components,
        )
        return stored(
            with_components.withColumn(
                "kept", col("vec_id").eqNullSafe(col("component_id"))
            )
        )


def drop_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Return the rows that `find_near_duplicate_vectors` marks as `kept`, with all their columns."""
    duplicate_ids = (
        find_near_duplicate_vectors(embeddings, threshold)
        .filter("NOT kept")
        .select("vec_id")
    )
    return anti_join(embeddings, duplicate_ids, {"vec_id": col("vec_id")})


def _is_valid_embedding(embedding: Column) -> Column:
    """Check that an embedding is non-zero and has only finite, non-null elements.

    Spark orders NaN above infinity, so the minimum and maximum are enough to detect non-finite elements.
    """
    magnitude = greatest(F.abs(array_min(embedding)), F.abs(array_max(embedding)))
    return (magnitude > 0) & (magnitude < float("inf")) & ~exists(embedding, isnull)


def _find_similarity_links(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    max_block_rows: int,
    materialise: MaterialiseFn,
) -> DataFrame:
    """Return rows with a `vec_id`, a partial `n_links` count, and a `root` in the same connected component."""
    dimension = size("embedding")
    most_common = (
        vectors.groupBy(dimension.alias("dimension"))
        .count()
        .orderBy(desc("count"), "dimension")
        .first()
    )
    if most_common is None:
        return vectors.select(
            "vec_id",
            lit(0).cast("bigint").alias("n_links"),
            col("vec_id").alias("root"),
        )
    indexed = vectors.filter(dimension == most_common["dimension"])
    unindexed = vectors.filter(dimension != most_common["dimension"])
    cell_index = fit_cell_index(
        indexed,
        most_common["count"],
        most_common["dimension"],
        threshold,
        recall,
        materialise,
    )
    assigned = assign_cells(indexed, cell_index, threshold)
    assigned = materialise(
        assigned.unionByName(
            unindexed.withColumn("cells", array(-dimension)), allowMissingColumns=True
        )
    )
    block_rows = min(
        max_block_rows,
        2 * most_common["count"] * cell_index.probes // len(cell_index.centroids),
    )

    cores = assigned.groupBy("core").agg(
        count("core").alias("members"), F.min("vec_id").alias("root")
    )
    assigned = join_lookup_table(
        assigned,
        materialise(cores.filter(col("members") > block_rows)),
        ["core"],
        "left",
    )
    core_links = assigned.filter("root IS NOT NULL").selectExpr(
        "vec_id", "members - 1 AS n_links", "root"
    )

    tiles = _build_tiles(
        assigned.select("vec_id", "embedding", "cells", "root"), block_rows, materialise
    )
    schema = "vec_id bigint, n_links bigint, root bigint"
    return map_groups(
        tiles, ["cell", "left", "right"], partial(_compare_tile, threshold), schema
    ).unionByName(core_links)


def _build_tiles(
    assigned: DataFrame, block_rows: int, materialise: MaterialiseFn
) -> DataFrame:
    """Replicate each vector to every block pair (`left`, `right`) that includes its block.

    Within a cell, each large core, identified by its `root`, gets its own blocks, which are not paired with each other.
    """
    exploded = assigned.withColumn("cell", explode("cells"))
    cell_window = Window.partitionBy("cell")
    layout = exploded.groupBy("cell", "root").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    layout = layout.withColumns(
        {
            "first": F.sum("blocks").over(cell_window.orderBy("root")) - col("blocks"),
            "last_in_cell": F.sum("blocks").over(cell_window) - 1,
        }
    )
    with_blocks = join_lookup_table(exploded, materialise(layout), ["cell", "root"])
    with_blocks = with_blocks.withColumn(
        "block", col("first") + pmod(xxhash64("vec_id", "cell"), col("blocks"))
    )
    paired = with_blocks.withColumn(
        "partner", explode(sequence(lit(0), "last_in_cell"))
    )
    paired = paired.filter(
        "root IS NULL OR partner NOT BETWEEN first AND first + blocks - 1"
    )
    tile_keys = (
        least("block", "partner").alias("left"),
        greatest("block", "partner").alias("right"),
    )
    return paired.select("cell", *tile_keys, "block", "vec_id", "embedding", "cells")


def _compare_tile(threshold: float, tile: pa.RecordBatch) -> Columns:
    ids = tile["vec_id"].to_numpy()
    vectors = normalize_embeddings(tile["embedding"])
    block_ids = tile["block"].to_numpy()
    cells = tile["cells"].flatten().to_numpy().reshape(len(ids), -1)
    cell, left, right = (tile[name][0].as_py() for name in ("cell", "left", "right"))
    left_rows = np.flatnonzero(block_ids == left)
    right_rows = np.flatnonzero(block_ids == right)
    adjacency = vectors[left_rows] @ vectors[right_rows].T >= threshold
    if left == right:
        adjacency = np.triu(adjacency, 1)

    left_has_link = adjacency.any(axis=1)
    right_has_link = adjacency.any(axis=0)
    left_rows = left_rows[left_has_link]
    right_rows = right_rows[right_has_link]
    adjacency = adjacency[left_has_link][:, right_has_link]
    for left_cells in cells[left_rows].T:
        for right_cells in cells[right_rows].T:
            adjacency[left_cells < cell] &= (
                left_cells[left_cells < cell, None] != right_cells
            )

    degrees = np.zeros(len(ids), np.int64)
    degrees[left_rows] += adjacency.sum(axis=1)
    degrees[right_rows] += adjacency.sum(axis=0)
    nodes, roots = _compute_spanning_edges(ids[left_rows], ids[right_rows], adjacency)
    id_order = np.argsort(ids)
    return {
        "vec_id": nodes,
        "n_links": degrees[id_order[np.searchsorted(ids, nodes, sorter=id_order)]],
        "root": roots,
    }


def _compute_spanning_edges(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `contract_to_stars` to an adjacency matrix in chunks of rows, since the matrix may be fully dense."""
    nodes = roots = left_ids[:0]
    for start in range(0, len(left_ids), 128):
        rows, columns = np.nonzero(adjacency[start : start + 128])
        nodes, roots = contract_to_stars(
            np.append(nodes, left_ids[start + rows]),
            np.append(roots, right_ids[columns]),
        )
    return nodes, roots
