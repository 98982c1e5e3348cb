"""Scan documents for licences using prioritised signature rules.

Each text is read once. Its words are intersected with the rule keywords as a prefilter, and only rules with a matching
keyword evaluate their regex. Later stages process narrow rows: one per detection, or one per document if it has none.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_overlap,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode_outer,
    from_json,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    rlike,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shelfline.llm.licenses.rules import Signature, default_signatures
from shelfline.llm.support.frames import ascii_lower
from shelfline.operators.selection import optimization_barrier

# Capped because the rules are broadcast.
MAX_SIGNATURES = 100_000

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Partition by content so that task retries are deterministic. `row` is only used to distinguish duplicate rows.
_CONTENT_KEY = ["doc_id", "text_hash"]
_DOCUMENT_COLUMNS = [*_CONTENT_KEY, "row", "n_words"]
_RULE_COLUMNS = ["priority", "label", "confidence", "base"]
_DETECTION_COLUMNS = ["start", "end", *_RULE_COLUMNS]
_KEYWORD_RULES_SCHEMA = (
    "array<struct<keyword: string, earlier: array<string>, pattern: string, "
    "priority: int, label: string, confidence: double, base: boolean>>"
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return `doc_id`, `n_words`, base rule matches, detected licences and supporting `detections` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. A detection contained in a
    longer one is suppressed. Among the rest, one that overlaps a higher-priority detection is also suppressed.

    - `n_base`, `first_word`, `last_word`, `base_labels`: the count, first and last start positions, and labels of
      the base rule matches, including suppressed ones.
    - `labels`: the base labels plus those of the unsuppressed detections, sorted and comma-separated.
    - `score`: the highest confidence among the unsuppressed detections, or 0 if there are none.

    Null or empty texts have no words or labels. Long texts are scanned in full. Duplicate rows are preserved.
    A null `doc_id` is passed through and other columns are ignored. Empty input produces empty output.
    """
    detections = _flag_surviving_detections(
        _find_rule_matches(
            _join_candidate_rules(
                docs, default_signatures() if signatures is None else signatures
            )
        )
    )
    is_base = col("base")
    is_accepted = col("survives") & col("label").isNotNull()

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    return (
        detections.groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start"))).alias("first_word"),
            F.max(when(is_base, col("start"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_base | is_accepted).alias("labels"),
            F.max(when(is_accepted, col("confidence")).otherwise(0.0)).alias("score"),
            sort_array(
                collect_list(when(is_accepted, struct("start", "end", "label")))
            ).alias("detections"),
        )
        .drop("text_hash", "row")
    )


def _join_candidate_rules(
    docs: DataFrame, signatures: Sequence[Signature]
) -> DataFrame:
    """Left-join each document to the rules whose keywords it contains, and normalise `text` to space-separated words."""
    if len(signatures) > MAX_SIGNATURES:
        raise ValueError(f"At most {MAX_SIGNATURES} signatures are supported.")
    keyword_rules = [
        {
            **rule._asdict(),
            "priority": priority,
            "keyword": keyword,
            "earlier": rule.keywords[:keyword_idx],
        }
        for priority, rule in enumerate(signatures)
        for keyword_idx, keyword in enumerate(rule.keywords)
    ]
    rules = docs.sparkSession.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(keyword_rules)), _KEYWORD_RULES_SCHEMA))
    )
    keywords = from_json(
        lit(json.dumps(sorted({entry["keyword"] for entry in keyword_rules}))),
        "array<string>",
    )

    padded_text = concat(
        lit(" "), coalesce(col("text").cast("string"), lit("")), lit(" ")
    )
    normalised_text = regexp_replace(
        ascii_lower(col("text")), _WORD_SEPARATOR_PATTERN, " "
    )
    doc_keywords = (
        docs.select(
            "doc_id", F.hash("text").alias("text_hash"), padded_text.alias("text")
        )
        .withColumn("row", monotonically_increasing_id())
        # The prefilter can use the faster Unicode lowercasing, which finds every keyword that ASCII lowercasing would.
        .withColumn(
            "words", optimization_barrier(split(lower("text"), _WORD_SEPARATOR_PATTERN))
        )
        .withColumn("n_words", size("words").cast("bigint") - 2)
        .withColumn("found", optimization_barrier(array_intersect("words", keywords)))
        .withColumn(
            "text", optimization_barrier(when(size("found") > 0, normalised_text))
        )
        .withColumn("word", explode_outer("found"))
    )
    is_first_keyword_match = (col("word") == col("keyword")) & ~arrays_overlap(
        "earlier", "found"
    )
    return doc_keywords.join(broadcast(rules), is_first_keyword_match, "left")


def _find_rule_matches(candidates: DataFrame) -> DataFrame:
    """Return one row per rule match, spanning words [`start`, `end`). Documents without a match get a row of nulls.

    Every word is preceded by a space. After wrapping matches in delimiters and removing everything else except
    spaces, the segment lengths alternate between the number of words skipped and the number of words matched.
    """
    pattern = concat(lit(" (?:"), "pattern", lit(")(?= )"))
    delimited = regexp_replace(
        regexp_replace("text", pattern, lit("|$0|")), "[^ |]++", ""
    )
    segments = posexplode_outer(when(rlike("text", pattern), split(delimited, "[|]")))
    spans = candidates.select(
        *_DOCUMENT_COLUMNS, *_RULE_COLUMNS, segments.alias("place", "stretch")
    )
    spans = spans.withColumn("stretch", length("stretch")).repartition(*_CONTENT_KEY)
    end = F.sum("stretch").over(
        Window.partitionBy(*_DOCUMENT_COLUMNS, "priority").orderBy("place")
    )
    spans = spans.withColumn("end", end).withColumn(
        "start", col("end") - col("stretch")
    )
    is_match = col("place") % 2 == 1
    return spans.select(
        *_DOCUMENT_COLUMNS,
        *(when(is_match, col(name)).alias(name) for name in _DETECTION_COLUMNS),
    ).distinct()


def _flag_surviving_detections(detections: DataFrame) -> DataFrame:
    """Add a `survives` flag marking unsuppressed detections. Uses window functions to avoid a pairwise self-join."""
    span_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(
        "start", desc("end"), "priority"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = detections.withColumn(
        "outermost", coalesce(max_previous_end, lit(0)) < col("end")
    )
    words = flagged.withColumn("word", explode_outer(sequence("start", col("end") - 1)))
    top_priority = F.min(when(col("outermost"), col("priority"))).over(
        Window.partitionBy(*_DOCUMENT_COLUMNS, "word")
    )
    words = words.withColumn(
        "wins", col("outermost") & (col("priority") == top_priority)
    )
    return words.groupBy(*_DOCUMENT_COLUMNS, *_DETECTION_COLUMNS).agg(
        bool_and("wins").alias("survives")
    )
