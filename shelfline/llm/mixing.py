"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its share of the mixture divided by its share of the corpus. Each document's copy count
is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of the document. Counts
are independent, so no ranking is needed however large a source is, and task retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    floor,
    greatest,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfline.llm.support.frames import join_lookup_table, replicate_rows, stored
from shelfline.operators.joins import join_null_safe
from shelfline.operators.selection import optimization_barrier
from shelfline.runtime.local_rows import create_small_dataframe

# Tail probability beyond this many standard deviations, plus a margin for small rates, is below the sampler's resolution.
_POISSON_TAIL_STDDEVS = 9
_POISSON_TAIL_MARGIN = 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents to the rates from `compute_sampling_rates`, in a global random order.

    Adds the source's `rate`, a zero-based `copy` number and the `shuffle_key` used to partition and sort the
    rows. These overwrite existing columns with the same names; all other columns are unchanged.
    Sampling is keyed on `doc_id`, or on the text if the id is null, so duplicate rows are sampled identically.
    Null, empty and long texts are copied unchanged. Empty input produces empty output.
    """
    rates = compute_sampling_rates(docs, weights, smoothing, epochs, size).select(
        "source", "rate"
    )
    max_rate = rates.agg(F.max("rate")).first()[0] or 0.0
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    wrapped = docs.select(
        struct("*").alias("doc"), _source_column(), doc_hash.alias("identity")
    )
    uniform = (shiftrightunsigned("identity", 12) + 0.5) / 2.0**52
    sampled = join_lookup_table(wrapped, rates, ["source"]).withColumn(
        "copies", optimization_barrier(poisson_quantile(col("rate"), uniform))
    )

    replicated = replicate_rows(
        sampled,
        "copies",
        "copy",
        at_most=max_rate
        + _POISSON_TAIL_STDDEVS * max_rate**0.5
        + _POISSON_TAIL_MARGIN
        + 1,
    )
    keyed = replicated.withColumn("shuffle_key", xxhash64("identity", "copy"))
    shuffled = keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    added_columns = ["rate", "copy", "shuffle_key"]
    return shuffled.select(
        *(col("doc")[name].alias(name) for name in docs.drop(*added_columns).columns),
        *added_columns
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, `target_share` of the mixture and required sampling `rate` for each `source`.

    Shares are proportional to `weights`. Sources without a weight get a zero share, and weights without documents
    are ignored. If `weights` is omitted, shares are proportional to size raised to `smoothing`: 1 keeps the corpus
    proportions and 0 makes them uniform. The mixture is `epochs` times the size of the corpus. Document size is the
    character count unless `size` is given, with a minimum of 1. A null source is treated as a regular source.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    document_size = greatest(
        (length("text") if size is None else size).cast("bigint"), lit(1)
    )
    source_sizes = docs.groupBy(_source_column()).agg(
        F.sum(document_size).alias("size")
    )
    if weights is None:
        weighted = source_sizes.withColumn(
            "weight", F.pow("size", lit(float(smoothing)))
        )
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = create_small_dataframe(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
        weighted = join_null_safe(
            source_sizes, source_weights, ["source"], "left"
        ).fillna(0.0, ["weight"])
    weighted = stored(weighted)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * float(total_size or 0)) / col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), F.round(rate, 12).alias("rate")
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least `probability`.

    For high rates P(X = 0) underflows, so the sum starts at the lower tail cutoff, using Stirling's series for its PMF.
    """
    tail_width = _POISSON_TAIL_STDDEVS * sqrt(rate)
    min_count = when(
        rate - tail_width > _POISSON_TAIL_MARGIN, floor(rate - tail_width)
    ).otherwise(0)
    log_pmf = (
        min_count * (log(rate / min_count) + 1)
        - log(2 * math.pi * min_count) / 2
        - 1 / (12 * min_count)
        - rate
    )
    initial_pmf = exp(when(min_count > 0, log_pmf).otherwise(-rate))

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(
            count.alias("count"), pmf.alias("chance"), cdf.alias("cumulative")
        )

    def update_state(acc: Column, count: Column) -> Column:
        pmf = acc["chance"] * rate / count
        next_state = make_state(count, pmf, acc["cumulative"] + pmf)
        return when(acc["cumulative"] < probability, next_state).otherwise(acc)

    counts = sequence(min_count + 1, ceil(rate + tail_width) + _POISSON_TAIL_MARGIN)
    return aggregate(
        counts, make_state(min_count, initial_pmf, initial_pmf), update_state
    )["count"]


def _source_column() -> Column:
    return col("source").cast("string").alias("source")
