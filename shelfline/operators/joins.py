"""Join helpers that minimise shuffling and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows.

    Adaptive query execution would only learn its size after shuffling the other side of the join.
    """
    row_count = df.count()
    if row_count == 0:
        # A known-empty relation lets Spark eliminate the join and, for an inner join, the other side's scan too.
        return df.limit(0)
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def _bloom_slot_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    hash_expr = f"xxhash64({', '.join(keys)})"
    slot = expr(f"pmod(shiftright({hash_expr}, 18), {MAX_BROADCAST_ROWS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    return slot, mask


def build_bloom_filter(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys for `split_by_bloom_filter`, with one row per 64-bit word."""
    slot, mask = _bloom_slot_and_mask(keys)
    return lookup.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    bloom_filter: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `lookup` and rows whose key definitely is not.

    The keys must have the same types on both sides. They are broadcast as a Bloom filter of at most
    `MAX_BROADCAST_ROWS` words. False positives increase with the number of keys, so follow up with an exact join
    on the first result. To split several tables by the same keys, materialise the result of `build_bloom_filter`
    and pass it as `bloom_filter`.
    """
    if bloom_filter is None:
        bloom_filter = build_bloom_filter(lookup, keys)
    slot, mask = _bloom_slot_and_mask(keys)
    probed = df.join(broadcast(bloom_filter), slot == col("_slot"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left` to `right`, which should have few rows per key, treating null keys as equal.

    Use this instead of a window partitioned by the key, which would send a hot key to a single task. Spark
    broadcasts a small `right` automatically. For a large one, the null-safe comparison forces a separate
    shuffle on each side, even directly after an aggregation on the same keys. Adaptive query execution
    needs those shuffles to split a skewed key across tasks.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
