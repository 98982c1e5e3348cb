"""Group similar shingle sets and probe a group with a batch of queries.

Each set has a `component`, its full `size`, and a `shared` array of the shingles that also occur in another set,
ordered by ascending frequency. Given a similarity threshold `percent`, two sets are joined by an edge when
`overlap * (100 + percent) >= percent * (size + other size)`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    greatest,
    lit,
    size,
    struct,
    xxhash64,
)

from shelfline.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    unpack_list_array,
)
from shelfline.llm.support.links import contract_to_stars
from shelfline.llm.support.tasks import Columns, map_batches

# Maximum shingles per group; only a group with a single set may exceed it. Each set has a minimum weight,
# so this also bounds the number of sets per group.
SHINGLES_PER_GROUP = 2**17
EDGE_SCHEMA = "one bigint, other bigint"

_MIN_SET_WEIGHT = 512
_MEMBER_COLUMNS = ["doc_id", "component", "size", "shared"]


def load() -> Column:
    """Return the weight a set contributes towards the `SHINGLES_PER_GROUP` limit."""
    return greatest(size("shared"), lit(_MIN_SET_WEIGHT))


def similarity_keys(percent: int) -> Column:
    """Return two blocking keys that similar sets are likely to share: the min and max hash, excluding the rarest shingles."""
    suffix_length = ceil(col("size") * percent / 100).cast("int")
    suffix = F.slice("shared", -suffix_length, suffix_length)
    return array(array_min(suffix), array_max(suffix))


def build_groups(shingle_sets: DataFrame, shingles_per_group: int) -> DataFrame:
    """Return one row per group with its `members`, all from one `family`, and the sorted `union` of their shingles."""
    schema = f"members array<{shingle_sets.select(_MEMBER_COLUMNS).schema.simpleString()}>, union array<bigint>"
    return map_batches(
        _range_partition_by_family(shingle_sets),
        partial(_build_group_batches, shingles_per_group),
        schema,
    )


def find_edges_within_groups(
    shingle_sets: DataFrame, percent: int, shingles_per_group: int
) -> DataFrame:
    """Split each `family` into groups and return the edges between components found within each group."""
    return map_batches(
        _range_partition_by_family(shingle_sets),
        partial(_build_edge_batches, percent, shingles_per_group),
        EDGE_SCHEMA,
    )


def probe_group(
    percent: int, union: np.ndarray, members: pa.StructArray, queries: pa.StructArray
) -> Columns:
    """Return edges that connect each query's component to the components of its matching members.

    A query is compared with individual members only if its overlap with their union meets the threshold.
    """
    shingles, offsets = unpack_list_array(queries.field("shared"))
    positions = np.minimum(np.searchsorted(union, shingles.to_numpy()), len(union) - 1)
    in_union = union[positions] == shingles.to_numpy()
    positions, offsets = positions[in_union], lengths_to_offsets(in_union)[offsets]
    query_sizes = queries.field("size").to_numpy()
    candidates = np.flatnonzero(100 * np.diff(offsets) >= percent * query_sizes)
    if not len(candidates):
        return {"one": candidates, "other": candidates}

    member_shingles, member_offsets = unpack_list_array(members.field("shared"))
    incidence = np.zeros((len(union), len(members)), np.uint8)
    incidence[
        np.searchsorted(union, member_shingles.to_numpy()),
        offsets_to_segment_ids(member_offsets),
    ] = 1
    overlaps = np.array(
        [
            incidence[positions[offsets[i] : offsets[i + 1]]].sum(0, np.int64)
            for i in candidates
        ]
    )
    size_sums = query_sizes[candidates, None] + members.field("size").to_numpy()
    candidate_idx, member_idx = np.nonzero(
        overlaps * (100 + percent) >= percent * size_sums
    )
    endpoints = (
        queries.field("component").to_numpy()[candidates[candidate_idx]],
        members.field("component").to_numpy()[member_idx],
    )
    nodes, roots = contract_to_stars(*endpoints)
    return {"one": nodes[nodes != roots], "other": roots[nodes != roots]}


def _range_partition_by_family(shingle_sets: DataFrame) -> DataFrame:
    """Range-partition and sort the sets evenly, so that a large family is spread across tasks."""
    sort_keys = ["family", xxhash64("family", "doc_id")]
    sorted_sets = shingle_sets.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_sets.select(
        "family", load().alias("load"), struct(*_MEMBER_COLUMNS).alias("member")
    )


def _split_into_groups(
    shingles_per_group: int, batch: pa.RecordBatch
) -> list[pa.StructArray]:
    starts, current_family, group_weight = [], None, 0
    for row_idx, (family, weight) in enumerate(
        zip(batch["family"].to_pylist(), batch["load"].to_pylist())
    ):
        if family != current_family or group_weight + weight > shingles_per_group:
            starts.append(row_idx)
            current_family, group_weight = family, 0
        group_weight += weight
    return [
        batch["member"][start:end]
        for start, end in zip(starts, [*starts[1:], len(batch)])
    ]


def _union_shingles(members: pa.StructArray) -> np.ndarray:
    shingles = np.sort(members.field("shared").flatten().to_numpy())
    return shingles[is_run_start(shingles)]


def _build_group_batches(
    shingles_per_group: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = _split_into_groups(shingles_per_group, batch)
        unions = list(map(_union_shingles, groups))
        members = to_list_array(
            batch["member"], lengths_to_offsets(list(map(len, groups)))
        )
        union_lists = to_list_array(
            np.concatenate(unions), lengths_to_offsets(list(map(len, unions)))
        )
        yield pa.record_batch({"members": members, "union": union_lists})


def _build_edge_batches(
    percent: int, shingles_per_group: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            members
            for members in _split_into_groups(shingles_per_group, batch)
            if len(members) > 1
        )
        if edge_batches := [
            pa.record_batch(
                probe_group(percent, _union_shingles(members), members, members)
            )
            for members in groups
        ]:
            yield pa.concat_batches(edge_batches)
