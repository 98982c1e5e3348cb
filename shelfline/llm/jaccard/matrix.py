"""Token-group matrix: an inverted index from shingles to groups, used to find the groups each set must probe."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfline.llm.jaccard.groups import EDGE_SCHEMA, load, probe_group
from shelfline.llm.support.tasks import Columns, map_groups
from shelfline.operators.joins import join_null_safe


def find_candidate_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Pair each `doc_id` with every `group` that may contain a match of equal or smaller size in another component.

    Matrix rows are looked up in two steps, first by component and then by group. This skips all groups in a
    query's own component at once, which matters because a large near-duplicate cluster spans many groups.
    """
    prefix_entries = _build_prefix_entries(groups, percent)
    index_entries = prefix_entries.filter("reach >= size")
    size_bounds = (F.min("size").alias("smallest"), F.max("reach").alias("farthest"))
    size_filter = "smallest <= least(size, reach) AND size <= farthest"

    component_index = index_entries.groupBy("shingle", "sole_component").agg(
        *size_bounds
    )
    cross_component = join_null_safe(
        prefix_entries.drop("group", "sole_component"), component_index, ["shingle"]
    )
    cross_component = cross_component.filter(
        f"NOT (component <=> sole_component) AND {size_filter}"
    ).drop("smallest", "farthest")
    group_index = index_entries.groupBy("shingle", "sole_component", "group").agg(
        *size_bounds
    )
    candidates = join_null_safe(
        cross_component, group_index, ["shingle", "sole_component"]
    ).filter(size_filter)
    return candidates.groupBy("group", "doc_id").agg(F.max("load").alias("load"))


def probe_groups(
    candidates: DataFrame, groups: DataFrame, percent: int, shingles_per_batch: int
) -> DataFrame:
    """Probe the candidate groups and return the resulting edges between components.

    To limit skew, the queries for a hot group are salted into batches and the group is replicated to each batch.
    """
    batch_counts = candidates.groupBy("group").agg(
        ceil(F.sum("load") / shingles_per_batch).alias("batches")
    )
    salted = join_null_safe(candidates, batch_counts, ["group"]).withColumn(
        "batch", pmod(xxhash64("doc_id"), col("batches"))
    )
    shingle_sets = groups.select(explode("members").alias("query"))
    queries = salted.join(shingle_sets, col("doc_id") == col("query.doc_id")).select(
        "group", "batch", "query"
    )
    replicated_groups = groups.join(batch_counts, "group").withColumn(
        "batch", explode(sequence(lit(0), col("batches") - 1))
    )
    batches = queries.unionByName(
        replicated_groups.drop("batches"), allowMissingColumns=True
    )
    return map_groups(
        batches, ["group", "batch"], partial(_probe_batch, percent), EDGE_SCHEMA
    )


def _build_prefix_entries(groups: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix-filter entries: the shingles that could be the rarest it shares with a match.

    The overlap is then at most the number of shingles from that position onwards, which bounds the size of a
    match by `reach`. Only these matrix rows need to be read, and they are the sparsest.
    """
    min_component = array_min("members.component")
    max_component = array_max("members.component")
    labelled_groups = groups.withColumn(
        "sole_component", when(min_component == max_component, min_component)
    )
    members = labelled_groups.select("group", "sole_component", inline("members"))
    min_overlap = ceil(col("size") * percent / 100)
    prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
    members = members.withColumns(
        {"n_shared": size("shared"), "load": load(), "shared": prefix}
    )
    entries = members.select("*", posexplode("shared").alias("place", "shingle"))
    max_match_size = expr(
        f"bigint(n_shared - place) * {100 + percent} DIV {percent} - size"
    )
    return entries.withColumn("reach", max_match_size).drop(
        "shared", "n_shared", "place"
    )


def _probe_batch(percent: int, rows: pa.RecordBatch) -> Columns:
    return probe_group(
        percent,
        rows["union"].flatten().to_numpy(),
        rows["members"].flatten(),
        rows["query"].drop_null(),
    )
