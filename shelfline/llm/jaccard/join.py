"""Exact Jaccard self-join on word shingles using a token-group matrix.

The index is from Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (2021). Similar sets are
grouped, a query's overlap with a group's union is an upper bound on its overlap with any member, and only groups
whose bound meets the threshold are probed. Group assignment affects performance but never the result.

1. Prune sets that share too few shingles with the rest of the corpus to have a match. This removes most documents.
2. Link identical sets to one representative, and drop shingles that occur in only one representative.
3. Compare representatives within their own groups, which connects most of any large near-duplicate cluster.
4. Give large components their own groups, then have each set probe every group that could still add an edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from shelfline.llm.jaccard.groups import (
    SHINGLES_PER_GROUP,
    build_groups,
    similarity_keys,
    find_edges_within_groups,
)
from shelfline.llm.jaccard.matrix import probe_groups, find_candidate_groups
from shelfline.llm.jaccard.shingles import count_shared_shingles, build_shingle_sets
from shelfline.llm.support.frames import (
    MaterialiseFn,
    select_id_and_text,
    join_lookup_table,
    stored,
    temporary_tables,
    anti_join,
)
from shelfline.llm.support.links import find_connected_components
from shelfline.operators.components import relabel
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import first_per_group

_LARGE_COMPONENT_SIZE = 16


def find_near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    shingles_per_group: int = SHINGLES_PER_GROUP,
) -> DataFrame:
    """Return `n_shingles` and `component_id`, the smallest id in the connected component, for each `doc_id`.

    A document's set contains its distinct `width`-word shingles, or a single shingle of all its words if it has
    fewer. Two documents match when their Jaccard similarity is at least `percent` percent (inclusive).
    Null texts and texts without words have an empty set and never match. Long texts are not truncated.
    Rows with the same id are merged into one row with the edges of all their texts and the size of the largest
    set. Rows with a null id never match and produce a single row with null ids. Other columns are ignored.
    Empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100.")
    docs = select_id_and_text(docs)
    with temporary_tables() as materialise:
        shingle_counts = materialise(count_shared_shingles(docs, width))
        candidates = shingle_counts.filter(
            f"doc_id IS NOT NULL AND 100 * n_shared >= {percent} * fewest_shingles"
        )
        shingle_sets = materialise(
            build_shingle_sets(
                join_lookup_table(
                    docs, candidates.select("doc_id"), ["doc_id"], "left_semi"
                ),
                width,
            )
        )

        exact_edges = materialise(_find_exact_duplicate_edges(shingle_sets))
        distinct_sets = materialise(
            _order_shingles_by_frequency(
                first_per_group(shingle_sets, ["digest"], ["doc_id"]),
                percent,
                materialise,
            )
        )
        initial_components = find_connected_components(
            _find_edges_by_similarity_keys(
                distinct_sets, percent, shingles_per_group
            ).unionByName(exact_edges),
            materialise,
        )
        merged_components = find_connected_components(
            _find_cross_component_edges(
                distinct_sets,
                initial_components,
                percent,
                shingles_per_group,
                materialise,
            ),
            materialise,
        )
        labelled = shingle_counts.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        for components in (initial_components, merged_components):
            labelled = relabel(labelled, "component_id", components.drop("nodes"))
        return stored(labelled)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Rows with a null id are all kept.

    If several rows share that id, ties are broken by row values. Only the tied rows are shuffled for this.
    """
    join_keys = {"doc_id": col("doc_id")}
    near_duplicate_ids = (
        find_near_duplicate_components(docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    non_unique_ids = stored(
        docs.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    representatives = anti_join(docs, near_duplicate_ids, join_keys)
    tied_rows = join_lookup_table(
        representatives.select("doc_id", struct("*").alias("row")),
        non_unique_ids,
        ["doc_id"],
        "left_semi",
    )
    deduplicated = first_per_group(tied_rows, ["doc_id"], [to_json("row")]).select(
        "row.*"
    )
    return anti_join(representatives, non_unique_ids, join_keys).union(deduplicated)


def _find_exact_duplicate_edges(shingle_sets: DataFrame) -> DataFrame:
    representatives = shingle_sets.groupBy("digest").agg(F.min("doc_id").alias("other"))
    return join_null_safe(
        shingle_sets.select("digest", col("doc_id").alias("one")),
        representatives,
        ["digest"],
    ).drop("digest")


def _order_shingles_by_frequency(
    shingle_sets: DataFrame, percent: int, materialise: MaterialiseFn
) -> DataFrame:
    """Return the `size` and `shared` shingles (rarest first) of each set that shares enough to have a match."""
    # The digest hash is a secondary key that distinguishes different texts with the same id.
    shingle_sets = materialise(
        shingle_sets.select(
            "doc_id",
            F.hash("digest").alias("text"),
            size("shingles").alias("size"),
            "shingles",
        )
    )
    postings = shingle_sets.select(
        "doc_id", "text", "size", explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_shingles = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    shared_sets = (
        join_null_safe(postings, frequencies, ["shingle"])
        .groupBy("doc_id", "text", "size")
        .agg(sorted_shingles.alias("shared"))
    )
    shared_sets = shared_sets.select("doc_id", col("size").cast("bigint"), "shared")
    return shared_sets.filter(f"100L * size(shared) >= {percent} * size")


def _find_edges_by_similarity_keys(
    shingle_sets: DataFrame, percent: int, shingles_per_group: int
) -> DataFrame:
    """Find edges within groups, assigning each set under two blocking keys to connect the groups of a large family."""
    keyed_sets = shingle_sets.withColumn("component", col("doc_id")).withColumn(
        "family", explode(similarity_keys(percent))
    )
    return find_edges_within_groups(keyed_sets, percent, shingles_per_group)


def _find_cross_component_edges(
    shingle_sets: DataFrame,
    components: DataFrame,
    percent: int,
    shingles_per_group: int,
    materialise: MaterialiseFn,
) -> DataFrame:
    """Return the edges between existing `components` needed to connect every remaining pair of matching sets."""
    labelled = shingle_sets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).withColumns(
        {
            "component": coalesce("component", "doc_id"),
            "family": when(
                col("nodes") >= _LARGE_COMPONENT_SIZE, col("component")
            ).otherwise(similarity_keys(percent)[0]),
        }
    )
    groups = materialise(
        build_groups(labelled, shingles_per_group).withColumn(
            "group", monotonically_increasing_id()
        )
    )
    return probe_groups(
        materialise(find_candidate_groups(groups, percent)),
        groups,
        percent,
        2 * shingles_per_group,
    )
