"""Tests that Poisson resampling reaches its target weights and is deterministic."""

import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfline.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from shelfline.runtime.local_rows import create_small_dataframe
from tests.llm.support import documents, with_edge_case_rows
from tests.support import assert_same_rows, rows_of

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_poisson_quantile_matches_reference_implementation(spark):
    def reference_quantile(rate, probability):
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (rate, p)
        for rate in (1e-9, 0.3, 1.0, 7.5, 118.0, 130.0, 5000.0)
        for p in (1e-9, 0.1, 0.5, 0.9, 0.99999)
    ]
    df = create_small_dataframe(spark, [*cases, (0.0, 0.99)], "rate double, p double")
    actual = rows_of(df.select(poisson_quantile(col("rate"), col("p"))))
    assert actual == [*((reference_quantile(*case),) for case in cases), (0,)]


def test_mixture_matches_source_weights_and_is_shuffled(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'hot' WHEN id < 18000 THEN 'rare' WHEN id < 19000 THEN 'unwanted' END AS source"
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'abc' AS text", source_expr)
    weights = {"hot": 2, "rare": 1, None: 1, "absent": 9}
    mixed_rows = rows_of(mix_sources(docs, weights), "doc_id", "source", "copy")

    source_counts = Counter(source for _, source, _ in mixed_rows)
    assert dict(source_counts) == pytest.approx(
        {"hot": 10_000, "rare": 5000, None: 5000}, rel=0.05
    )
    copy_counts = np.bincount([doc_id for doc_id, _, _ in mixed_rows])[16_000:18_000]
    assert (copy_counts.mean(), copy_counts.var()) == pytest.approx(
        (2.5, 2.5), rel=0.12
    )
    assert len(set(mixed_rows)) == len(mixed_rows)
    doc_ids = np.array([doc_id for doc_id, _, _ in mixed_rows])
    assert abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1]) < 0.05
    assert_same_rows(
        rows_of(mix_sources(docs.repartition(5), weights), "doc_id", "source", "copy"),
        mixed_rows,
    )


def test_smoothed_weights_are_proportional_to_sqrt_of_source_size(spark):
    rates = compute_sampling_rates(
        documents(spark, [(1, "x" * 9, "a"), (2, None, None)], DOCUMENT_SCHEMA),
        epochs=2,
    )
    assert_same_rows(rows_of(rates), [("a", 9, 0.75, 15 / 9), (None, 1, 0.25, 5.0)])


def test_single_document_is_upsampled_to_target_size(spark):
    copy_indices = sorted(
        rows_of(
            mix_sources(
                documents(spark, [(1, "x", "a")], DOCUMENT_SCHEMA), epochs=5000
            ),
            "copy",
        )
    )
    assert (
        copy_indices == [(index,) for index in range(len(copy_indices))]
        and abs(len(copy_indices) - 5000) < 350
    )


def test_edge_case_rows_are_replicated_unchanged(spark):
    rows = [(*row, None) for row in with_edge_case_rows(["first", "long " * 400_000])]
    row_counts = Counter(
        rows_of(
            mix_sources(documents(spark, rows, DOCUMENT_SCHEMA), epochs=12),
            "doc_id",
            "text",
            "source",
            "doc",
        )
    )
    assert set(row_counts) == {(*row, "extra") for row in rows}
    assert row_counts[0, "first", None, "extra"] % 2 == 0
    assert mix_sources(documents(spark, [], DOCUMENT_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, [], DOCUMENT_SCHEMA), {"a": -1})
