"""Test the generic operators against brute-force results, with a hot key and groups that span partitions."""

import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from shelfline.functions.rounding import rounded_ratio
from shelfline.operators.components import connected_components
from shelfline.operators.joins import join_null_safe, split_by_bloom_filter
from shelfline.operators.running import (
    compute_exact_medians,
    with_row_number,
    with_running_aggregates,
    running_max,
    running_sum,
)
from shelfline.runtime.actions import run_concurrently
from shelfline.runtime.local_rows import create_small_dataframe
from shelfline.runtime.scratch import new_scratch_path
from shelfline.sources.versions import Versions
from tests.support import assert_same_rows, rows_of


@pytest.fixture(params=["one range", "many ranges"])
def skewed_rows(request):
    if request.param == "many ranges":
        request.getfixturevalue("as_on_a_cluster")
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (rng.choice(keys), position, rng.choice([None, rng.randint(-20, 60)]))
        for position in range(400)
    ]
    return [*rows, ("single", 400, 7), ("valueless", 401, None)]


def create_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "key string, place int, value int"
    ).repartition(3)


def test_running_aggregates(spark, skewed_rows):
    expected, preceding_values = [], defaultdict(list)
    for key, position, value in reversed(skewed_rows):
        expected.append(
            (
                position,
                sum(preceding_values[key]),
                max(preceding_values[key], default=None),
            )
        )
        preceding_values[key] += [] if value is None else [value]

    value = col("value")
    result = with_running_aggregates(
        create_df(spark, skewed_rows),
        ["key"],
        [desc("place")],
        total=running_sum(value),
        top=running_max(value),
    )
    assert_same_rows(rows_of(result, "place", "total", "top"), expected)


def test_row_numbers_are_consecutive(spark, skewed_rows):
    numbered_df = with_row_number(
        create_df(spark, skewed_rows), ["place"], "number", start=10
    )
    assert sorted(rows_of(numbered_df, "place", "number")) == [
        (position, position + 10) for _, position, _ in skewed_rows
    ]


def test_exact_medians(spark, skewed_rows):
    groups = defaultdict(list)
    for key, _, value in skewed_rows:
        groups[key] += [] if value is None else [value]
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in groups.items()
        if values
    ]
    assert_same_rows(
        rows_of(compute_exact_medians(create_df(spark, skewed_rows), ["key"], "value")),
        expected,
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_small_dataframe(spark, [("a",), (None,), ("b",)], "key string")
    right_df = create_small_dataframe(
        spark, [("a", 1), (None, 2)], "key string, figure int"
    )
    assert_same_rows(
        rows_of(join_null_safe(left_df, right_df, ["key"], "left")),
        [("a", 1), (None, 2), ("b", None)],
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (-3, -3)]
    edges_df = create_small_dataframe(
        spark, chain + star + cycle, "one bigint, other bigint"
    )

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-3, -2, -1],
        list(range(201)),
        list(range(1000, 1300)),
    ]


def test_rounded_ratio_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.choice([-8, -3, 2, 4, 7, 200]))
        for _ in range(300)
    ]
    just_below_midpoint = (Decimal("4.005") * 10**14 - Decimal("0.01"), 10**14)
    pairs += [just_below_midpoint, (Decimal("4.005") * 10**14, 10**14)]
    with localcontext(prec=60):
        expected = [
            (numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for numerator, denominator in pairs
        ]

    df = create_small_dataframe(
        spark, [*pairs, (Decimal(1), 0)], "top decimal(30,2), bottom bigint"
    )
    ratios = df.select(rounded_ratio(col("top"), col("bottom"))).collect()
    assert [row[0] for row in ratios] == [*expected, None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


def test_failed_version_is_not_published_and_its_number_is_reused(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    with store.publish() as first:
        pass
    with pytest.raises(OSError), store.publish() as failed:
        raise OSError("disk full")
    assert store.latest() == first
    with store.publish() as second:
        pass
    assert store.latest() == second == failed


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = new_scratch_path(spark, "test")
    assert path.startswith(spark.sparkContext.getCheckpointDir())
    assert path != new_scratch_path(spark, "test")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize("words, most_candidates", [(200_000, 320), (2, 3000)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr("shelfline.operators.joins.MAX_BROADCAST_ROWS", words)
    df = spark.range(3000).selectExpr("string(nullif(id % 1000, 0)) AS key", "id")
    candidates, unmatched = map(
        rows_of, split_by_bloom_filter(df, df.filter("id < 100"), ["key"])
    )
    assert_same_rows(candidates + unmatched, rows_of(df))
    assert all(row_id % 1000 >= 100 for _, row_id in unmatched)
    assert 300 <= len(candidates) <= most_candidates
