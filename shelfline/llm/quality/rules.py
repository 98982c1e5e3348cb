"""Quality filtering of documents that are too short, repetitive, or tokenisation outliers for their language.

Symbol noise, tables, all-caps text and mojibake need more tokens per character than prose, use byte fallback more
often, or repeat a few tokens. Typical values vary widely between languages, so the tolerance bands are derived from
the corpus: around the median for the same language and script, or for the script alone if the language is rare.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfline.llm.quality.measures import compute_text_metrics
from shelfline.llm.support.frames import join_lookup_table, stored, anti_join
from shelfline.llm.tokens.vocabulary import (
    BYTE_LEVEL_VOCABULARY,
    SENTENCEPIECE_VOCABULARY,
)

_UNBOUNDED = float("inf")
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class ToleranceBand:
    """Accepted range of a metric: at least `below` and `above` around the median, clamped to the hard limits."""

    below: float
    above: float
    lower_limit: float = 0.0
    upper_limit: float = _UNBOUNDED


FERTILITY_BANDS = {
    "token_entropy": ToleranceBand(below=0.2, above=_UNBOUNDED, lower_limit=3.0),
    "chars_per_token": ToleranceBand(below=0.4, above=1.0, upper_limit=12.0),
    "chars_per_piece": ToleranceBand(below=0.4, above=1.0, upper_limit=12.0),
    "fallback_share": ToleranceBand(below=_UNBOUNDED, above=0.05),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Each band extends at least `deviations` robust standard deviations on each side.

    A language or script gets its own bands once `min_documents` of its distinct texts pass the base rules.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    deviations: float = 4.0
    min_documents: int = 20
    bands: Mapping[str, ToleranceBand] = field(default_factory=FERTILITY_BANDS.copy)
    vocabulary: str = BYTE_LEVEL_VOCABULARY
    piece_vocabulary: str = SENTENCEPIECE_VOCABULARY


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns `doc_id`, `lang`, the `compute_text_metrics` columns, `base_failed`, the rejection `reason` and `kept`.

    Null or empty text fails the base rules, and long text is not truncated. Band bounds are inclusive. A null
    `lang` falls back to the script's bands, and a rare script to the hard limits only. Duplicate rows are preserved
    but count once towards the bands. A null `doc_id` is passed through and other columns are ignored. Empty input
    produces empty output.
    """
    return _compute_verdicts(docs, rules).drop("text_hash")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    rejected_df = stored(
        _compute_verdicts(docs, rules)
        .filter("NOT kept")
        .select(*_identity_columns())
        .distinct()
    )
    return anti_join(docs, rejected_df, _identity_columns())


def _identity_columns() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id"),
        "lang": col("lang").cast("string"),
        "text_hash": xxhash64("text"),
    }


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        *(column.alias(name) for name, column in _identity_columns().items()), "text"
    )
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    metrics_df = compute_text_metrics(texts, rules.vocabulary, rules.piece_vocabulary)
    metrics_df = stored(metrics_df.withColumn("base_failed", too_short | repetitive))

    valid_df = (
        metrics_df.filter("NOT base_failed")
        .select("text_hash", "lang", "script", "n_tokens", *rules.bands)
        .distinct()
    )
    language_stats = _compute_group_quartiles(
        valid_df.filter("lang IS NOT NULL"), ["lang", "script"], rules, "language_norm"
    )
    script_stats = _compute_group_quartiles(valid_df, ["script"], rules, "script_norm")
    joined_df = join_lookup_table(
        join_lookup_table(metrics_df, language_stats, ["lang", "script"], "left"),
        script_stats,
        ["script"],
        "left",
    )

    reason = when(too_short, "too_short").when(repetitive, "repetitive")
    for metric, band in rules.bands.items():
        reason = reason.when(
            _is_outside_band(
                metric, band, coalesce("language_norm", "script_norm"), rules.deviations
            ),
            metric,
        )
    return joined_df.select(*metrics_df.columns, reason.alias("reason")).withColumn(
        "kept", col("reason").isNull()
    )


def _compute_group_quartiles(
    metrics_df: DataFrame, keys: Sequence[str], rules: QualityRules, output_col: str
) -> DataFrame:
    """Compute exact quartiles per group. Values are rounded first to keep cardinality low at any group size."""
    quartiles = (
        percentile(F.round(metric, 2), [0.25, 0.5, 0.75]).alias(metric)
        for metric in rules.bands
    )
    median_tokens = exp(percentile(F.round(log("n_tokens"), 1), 0.5)).alias(
        "usual_tokens"
    )
    group_stats = metrics_df.groupBy(*keys).agg(
        count("*").alias("texts"), struct(median_tokens, *quartiles).alias(output_col)
    )
    return stored(group_stats.filter(col("texts") >= rules.min_documents).drop("texts"))


def _is_outside_band(
    metric: str, band: ToleranceBand, group_stats: Column, deviations: float
) -> Column:
    """Check whether a metric is outside its band. Short texts have higher sampling variance, so get a wider band."""
    q1, median, q3 = (group_stats[metric][i] for i in range(3))
    noise_factor = sqrt(
        greatest(try_divide(group_stats["usual_tokens"], col("n_tokens")), lit(1.0))
    )
    margin = deviations * noise_factor * (q3 - q1) / _NORMAL_IQR
    lower_bound = greatest(
        median - greatest(margin, lit(band.below)), lit(band.lower_limit)
    )
    upper_bound = least(
        median + greatest(margin, lit(band.above)), lit(band.upper_limit)
    )
    return ~col(metric).between(lower_bound, upper_bound)
