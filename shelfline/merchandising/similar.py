"""Recommend similar products using a top-k Jaccard similarity join on product names.

The search is exact and has two steps. First, names are sorted by their hashed words, as in the LSH forest of
Bawa et al. (2005). Similar names tend to sort close together, so a name's neighbours give a lower bound on the
similarity of its top matches. Second, the top matches that reach this threshold are found by prefix and positional
filtering, following Xiao et al. (2008): with words ordered rarest first, a match must share one of the first few.

Each name is shuffled once per word in that prefix. Pairs for a frequent word are scored within the task that
receives its names, and only each name's top matches are emitted.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfline.functions.words import extract_base_name_words
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import optimization_barrier, top_n_per_group
from shelfline.runtime.scratch import new_scratch_path
from shelfline.sources.staging import staged
from shelfline.sources.tables import overwrite_parquet
from shelfline.warehouse.current import newest_facts, join_categories

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words that occur in at most this many names are matched with a plain self-join.
MAX_RARE_WORD_FREQUENCY = 32
# A task holds at most two blocks of names for a word, and counts shared words one tile at a time.
NAMES_PER_BLOCK = 100_000
TILE_ROWS, TILE_COLUMNS = 120, 1024


def similar_products(
    fact: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    limit: int = 5,
    min_similarity: float = 0.3,
) -> DataFrame:
    """For each product, return the top matches in its main category by Jaccard similarity of name words.

    A match must share at least one word. Products with identical words are variants: they are not recommended for
    one another, and only the one with the smallest ID is recommended for others. Ties go to the smaller ID.
    """
    categorized = join_categories(
        newest_facts(fact), categories.filter("cat_l1 IS NOT NULL"), "cat_l1"
    )
    words = optimization_barrier(extract_base_name_words(col("product_name"))).alias(
        "words"
    )
    tokenized = (
        categorized.join(products, "product_id")
        .select("product_id", "cat_l1", words)
        .filter("size(words) > 0")
    )
    with (
        staged(tokenized) as product_words,
        staged(
            product_words.groupBy("cat_l1", "words").agg(
                F.min("product_id").alias("lead_id")
            )
        ) as distinct_names,
        staged(_sort_words_by_frequency(distinct_names)) as sorted_words,
        staged(
            _with_similarity_thresholds(sorted_words, limit, min_similarity)
        ) as names,
    ):
        prefix_index = _build_prefix_index(names, min_similarity)
        matches = _match_by_rare_words(prefix_index).unionByName(
            _match_by_frequent_words(prefix_index, limit)
        )
        # Overlap is counted from the matched word onward, so a pair's rarest shared word gives its full similarity.
        pairs = matches.repartition("lead_id").groupBy("lead_id", "similar_id")
        candidates = pairs.agg(F.max("similarity").alias("similarity"))
        top_matches = top_n_per_group(
            candidates, ["lead_id"], [desc("similarity"), "similar_id"], limit
        )
        result = join_null_safe(
            join_null_safe(product_words, distinct_names, ["cat_l1", "words"]),
            top_matches,
            ["lead_id"],
        )
        result = result.select("product_id", "position", "similar_id", "similarity")
        return overwrite_parquet(result, new_scratch_path(fact.sparkSession, "similar"))


def _sort_words_by_frequency(distinct_names: DataFrame) -> DataFrame:
    """Return each name's word count (`size`), shared `words` rarest first, and their main-category counts (`uses`)."""
    tokens = distinct_names.select(
        "lead_id", "cat_l1", size("words").alias("size"), explode("words").alias("word")
    )
    shared_word_counts = (
        tokens.groupBy("cat_l1", "word")
        .agg(count("*").alias("uses"))
        .filter("uses > 1")
    )
    return (
        join_null_safe(tokens, shared_word_counts, ["cat_l1", "word"])
        .repartition("lead_id")
        .groupBy("lead_id", "cat_l1", "size")
        .agg(sort_array(collect_list(struct("uses", "word"))).alias("ranked"))
        .selectExpr(
            "lead_id", "cat_l1", "size", "ranked.word AS words", "ranked.uses AS uses"
        )
    )


def _with_similarity_thresholds(
    names: DataFrame, limit: int, min_similarity: float
) -> DataFrame:
    """Add each name's threshold (`bar`): the similarity `limit` of its neighbours reach, floored at `min_similarity`.

    The names are range-partitioned evenly, so a skewed category or word is spread across tasks.
    """
    sort_keys = ["cat_l1", sort_array(transform("words", lambda word: F.hash(word)))]
    partitioned = names.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = partitioned.withColumn("bar", lit(float(min_similarity)))

    def tighten_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _iter_run_bounds(
                np.asarray(batch["cat_l1"].dictionary_encode().indices)
            ):
                run = batch[start:end]
                all_indices = np.arange(end - start)
                sizes = np.asarray(run["size"])
                thresholds = np.asarray(run["bar"]).copy()
                for rows, columns, overlaps in _iter_overlap_tiles(
                    run, all_indices, all_indices, thresholds
                ):
                    if len(columns) > limit:
                        similarities = overlaps / (
                            sizes[rows, None] + sizes[columns] - overlaps
                        )
                        similarities[rows[:, None] == columns] = 0
                        thresholds[rows] = np.maximum(
                            thresholds[rows],
                            np.partition(similarities, -limit)[:, -limit],
                        )
                yield run.drop_columns("bar").append_column("bar", pa.array(thresholds))

    return partitioned.mapInArrow(tighten_thresholds, partitioned.schema)


def _build_prefix_index(names: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per name and prefix `word`, with `words` sliced from that word onward.

    A prefix word is one that could be the rarest word shared with a match. Every row is a candidate for other
    names. `seeks` marks the rows that also act as probes, as their remaining words can reach the name's threshold.
    """
    entries = names.select("*", posexplode("words").alias("place", "word"))
    entries = entries.withColumns(
        {"uses": get("uses", "place"), "words": expr("slice(words, place + 1, size)")}
    )
    upper_bound = size("words") / col("size")
    return (
        entries.filter(upper_bound >= min_similarity)
        .withColumn("seeks", upper_bound >= col("bar"))
        .drop("place")
    )


def _match_by_rare_words(prefix_index: DataFrame) -> DataFrame:
    rare_entries = prefix_index.filter(col("uses") <= MAX_RARE_WORD_FREQUENCY)
    return (
        rare_entries.filter("seeks")
        .alias("one")
        .join(rare_entries.alias("other").hint("merge"), ["cat_l1", "word"])
        .filter("one.lead_id != other.lead_id")
        .withColumn(
            "shared",
            optimization_barrier(size(array_intersect("one.words", "other.words"))),
        )
        .withColumn("similarity", expr("shared / (one.size + other.size - shared)"))
        .filter("similarity >= one.bar")
        .selectExpr("one.lead_id", "other.lead_id AS similar_id", "similarity")
    )


def _match_by_frequent_words(prefix_index: DataFrame, limit: int) -> DataFrame:
    """Find each name's top matches per word. A very frequent word's names are hashed into blocks compared pairwise."""
    num_blocks = ceil(col("uses") / NAMES_PER_BLOCK)
    own_block = pmod(xxhash64("lead_id"), num_blocks)
    other_block = explode(sequence(lit(0), num_blocks - 1))

    def match_block_pair(group: pa.Table) -> pa.Table:
        (names,) = group.sort_by("lead_id").combine_chunks().to_batches()
        ids = names["lead_id"]
        block_ids = np.asarray(names["block"])
        is_probe = np.asarray(names["seeks"])
        low = names["low"][0].as_py()
        high = names["high"][0].as_py()
        results = []
        for probe_block, candidate_block in {(low, high), (high, low)}:
            probes = np.flatnonzero(is_probe & (block_ids == probe_block))
            candidates = np.flatnonzero(block_ids == candidate_block)
            similarities, match_indices = _find_top_matches(
                names, probes, candidates, limit
            )
            has_match = match_indices < len(names)
            columns = [
                ids.take(has_match.nonzero()[0]),
                ids.take(match_indices[has_match]),
                similarities[has_match],
            ]
            results.append(pa.table(columns, ["lead_id", "similar_id", "similarity"]))
        return pa.concat_tables(results)

    return (
        prefix_index.filter(col("uses") > MAX_RARE_WORD_FREQUENCY)
        .withColumn("theirs", other_block)
        .withColumns(
            {
                "low": least(own_block, "theirs"),
                "high": greatest(own_block, "theirs"),
                "block": own_block,
            }
        )
        .drop("uses", "theirs")
        .groupBy("cat_l1", "word", "low", "high")
        .applyInArrow(
            match_block_pair, "lead_id string, similar_id string, similarity double"
        )
    )


def _iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each run of equal values, evenly splitting runs longer than `TILE_COLUMNS`."""
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    ):
        num_parts = -((start - end) // TILE_COLUMNS)
        yield from pairwise(
            start + (end - start) * part // num_parts for part in range(num_parts + 1)
        )


def _find_top_matches(
    names: pa.RecordBatch, probes: np.ndarray, candidates: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `names`, return the similarities and row indices of its top matches that reach its threshold.

    Ties go to the earlier row. Unfilled slots hold the threshold (`bar`) and the sentinel index `len(names)`.
    """
    sizes = np.asarray(names["size"])
    slots = np.arange(max(limit, 1))
    similarities = np.repeat(np.asarray(names["bar"])[:, None], len(slots), axis=1)
    match_indices = np.full(similarities.shape, len(names))
    thresholds = similarities[:, -1]
    for rows, columns, overlaps in _iter_overlap_tiles(
        names, probes, candidates, thresholds
    ):
        runs, hits = list(_iter_run_bounds(sizes[columns])), np.empty(
            overlaps.shape, bool
        )
        size_sums = sizes[rows, None] + sizes[columns[[start for start, _ in runs]]]
        # If no candidate in this tile could win a tie, the threshold must be strictly exceeded.
        epsilon = np.where(match_indices[rows, -1:] < columns.min(), 1e-9, -1e-9)
        min_overlap = np.ceil(
            size_sums * thresholds[rows, None] / (1 + thresholds[rows, None]) + epsilon
        )
        min_overlap = min_overlap.clip(1, np.iinfo(overlaps.dtype).max).astype(
            overlaps.dtype
        )
        for run, (start, end) in enumerate(runs):
            np.greater_equal(
                overlaps[:, start:end],
                min_overlap[:, run, None],
                out=hits[:, start:end],
            )
        hit_rows, hit_columns = np.divmod(np.flatnonzero(hits), len(columns))
        left = rows[hit_rows]
        right = columns[hit_columns]
        hit_overlaps = overlaps[hit_rows, hit_columns]
        scores = np.where(
            left == right,
            -np.inf,
            hit_overlaps / (sizes[left] + sizes[right] - hit_overlaps),
        )

        updated_rows = np.unique(left)
        left = np.concatenate([left, updated_rows.repeat(len(slots))])
        right = np.append(right, match_indices[updated_rows])
        scores = np.append(scores, similarities[updated_rows])
        order = np.lexsort((right, -scores, left))
        top_k = order[np.searchsorted(left[order], updated_rows)[:, None] + slots]
        similarities[updated_rows], match_indices[updated_rows] = (
            scores[top_k],
            right[top_k],
        )
    return similarities, match_indices


def _iter_overlap_tiles(
    names: pa.RecordBatch,
    probes: np.ndarray,
    candidates: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield tiles as probe indices (rows), candidate indices sorted by size (columns) and pairwise shared-word counts.

    Probes that cannot reach their threshold in a tile are pruned from it. `thresholds` may increase between tiles.
    """
    words = names["words"].flatten().dictionary_encode()
    word_ids, sizes, lengths = map(
        np.asarray, (words.indices, names["size"], pc.list_value_length(names["words"]))
    )
    offsets = np.cumsum(lengths) - lengths
    pad_id = len(words.dictionary)

    def get_padded_word_ids(rows: np.ndarray) -> np.ndarray:
        positions = np.arange(lengths[rows].max())[:, None]
        return np.where(
            positions < lengths[rows],
            word_ids.take(offsets[rows] + positions, mode="clip"),
            pad_id,
        )

    probes = probes[np.argsort(lengths[probes])]
    candidates = candidates[np.lexsort((-lengths[candidates], sizes[candidates]))]
    for column_start in range(0, len(candidates), TILE_COLUMNS):
        columns = candidates[column_start : column_start + TILE_COLUMNS]
        max_length = lengths[columns].max()
        max_overlap = np.minimum(lengths[probes], max_length)
        viable_probes = probes[
            max_overlap
            / (sizes[probes] + np.maximum(sizes[columns[0]] - max_overlap, 0))
            >= thresholds[probes]
        ]
        if not len(viable_probes):
            continue
        candidate_word_ids = get_padded_word_ids(columns)
        vocabulary = np.flatnonzero(np.bincount(candidate_word_ids.ravel())[:pad_id])
        # Row 0 of the incidence matrix is reserved for padding and for words that no candidate in the tile has.
        word_to_row = np.zeros(pad_id + 1, np.intp)
        word_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)
        incidence = np.zeros((len(vocabulary) + 1, len(columns)), np.uint8)
        incidence[word_to_row[candidate_word_ids], np.arange(len(columns))] = (
            candidate_word_ids != pad_id
        )
        for row_start in range(0, len(viable_probes), TILE_ROWS):
            rows = viable_probes[row_start : row_start + TILE_ROWS]
            overlaps = np.zeros(
                (len(rows), len(columns)), np.min_scalar_type(max_length)
            )
            for word_rows in word_to_row[get_padded_word_ids(rows)]:
                overlaps += incidence.take(word_rows, axis=0)
            yield rows, columns, overlaps
